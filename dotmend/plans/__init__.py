"""End-to-end jobs that each read a data directory, process it and return a DataFrame.

Every job takes ``(spark, source)`` as its first arguments. Jobs that modify data also take a
``target`` directory and publish all their tables to it atomically. To recover an interrupted job,
rerun it with the same arguments.
"""
