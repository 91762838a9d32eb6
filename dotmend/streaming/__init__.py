"""Streaming jobs that process files as they are added to the platform's tables.

Each has a ``start_...`` function that returns the running query, and a ``stream_...`` job that
processes all available data, stops, and returns the stored result. Both resume from the checkpoint
of the last run with the same target. Late-arriving rows are never dropped.
"""
