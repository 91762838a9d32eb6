"""Operators that turn the platform's texts into training data for language models.

Nothing else in the library depends on this package.
"""
