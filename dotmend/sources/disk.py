"""Read file headers from storage on the executors.

Spark's ``binaryFile`` source is unsuitable: it cannot take paths from a column, loads whole files,
and skips empty files and those whose names start with ``_`` or ``.``.
"""

import errno
import os
import re
import stat
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.signatures import HEADER_BYTES
from dotmend.operators.joins import lookup_join
from dotmend.session import get_shuffle_partitions

# Opening a file on a share is I/O-bound, so each task runs several reads concurrently.
MAX_CONCURRENT_READS = 8

# Reads faster than this barely block on I/O, so threads would only add contention.
FAST_READ_THRESHOLD_SECONDS = 0.0002

# Cumulative delay beyond that per-read threshold before a batch switches to a thread pool.
PATIENCE_SECONDS = 0.1

# Backoff delay before each retry of a read that failed with a transient error.
RETRY_SECONDS = (0.1, 0.5, 2)

# Errors specific to the file or its path. Any other may be an outage and is treated as transient.
PERMANENT_ERRNOS = frozenset(
    getattr(errno, name)
    for name in "EACCES EINVAL EISDIR ELOOP ENAMETOOLONG ENOENT ENOTDIR ENXIO EPERM".split()
)


def read_headers(
    rows: DataFrame,
    path: Column,
    n: int = HEADER_BYTES,
    max_concurrent_reads: int = MAX_CONCURRENT_READS,
) -> DataFrame:
    """Add a ``head`` column with up to ``n`` leading bytes of each row's file, or null if unreadable.

    ``path`` is a mounted path or a URI that Arrow supports. Each distinct path is opened once,
    read-only. A missing, forbidden or malformed path affects only its own rows. Timeouts and other
    transient errors are retried and then fail the task, so valid files are not marked unreadable.

    The cost is dominated by opening files rather than by data size, so paths are repartitioned
    evenly into a fixed number of partitions, which Spark would otherwise coalesce. Each partition
    is sorted by path so that files in the same folder are read together.
    """
    with_paths = rows.withColumn("_path", path)
    paths = with_paths.select("_path").dropna().distinct()
    partitioned = paths.repartition(
        get_shuffle_partitions(rows.sparkSession), F.xxhash64("_path")
    )
    partitioned = partitioned.sortWithinPartitions("_path")
    headers = partitioned.withColumn(
        "head", _make_header_reader_udf(n, max_concurrent_reads)("_path")
    )
    return lookup_join(with_paths, headers.hint("merge"), ["_path"]).drop("_path")


def _make_header_reader_udf(n: int, max_concurrent_reads: int):
    # Nested functions are pickled by value, so executors don't need this package installed.
    filesystem_cache = {}
    is_uri = re.compile(r"\w+://").match

    def read_mounted(path):
        descriptor = os.open(path, os.O_RDONLY | os.O_NONBLOCK)
        try:
            return (
                os.read(descriptor, n)
                if stat.S_ISREG(os.fstat(descriptor).st_mode)
                else None
            )
        finally:
            os.close(descriptor)

    def read_remote(uri):
        scheme, remainder = uri.split("://", 1)
        host, _, relative_path = remainder.partition("/")
        if (scheme, host) not in filesystem_cache:
            filesystem_cache[scheme, host] = fs.FileSystem.from_uri(
                f"{scheme}://{host}/"
            )
        filesystem, root = filesystem_cache[scheme, host]
        path = f"{root.rstrip('/')}/{relative_path}"
        try:
            with filesystem.open_input_file(path) as file:
                return file.read(n)
        except OSError as error:
            # Arrow sets no errno when the path is a folder or an object store denies access.
            access_denied = re.search("ACCESS_DENIED|PERMISSION_DENIED", str(error))
            if error.errno is None and (
                access_denied or not filesystem.get_file_info(path).is_file
            ):
                return None
            raise

    def read_with_retry(path):
        for delay in (*RETRY_SECONDS, None):
            try:
                if is_uri(path):
                    return read_remote(path)
                return read_mounted(path.removeprefix("file:"))
            except ValueError:
                return None
            except OSError as error:
                if error.errno in PERMANENT_ERRNOS:
                    return None
                if delay is None:
                    raise
                time.sleep(delay)

    def read_until_deadline(paths):
        deadline = time.monotonic() + PATIENCE_SECONDS
        for path in paths:
            yield read_with_retry(path)
            deadline += FAST_READ_THRESHOLD_SECONDS
            if time.monotonic() > deadline:
                return

    @F.arrow_udf("binary")
    def read_batch(paths: pa.Array) -> pa.Array:
        path_list = paths.to_pylist()
        headers = list(read_until_deadline(path_list))
        remaining = path_list[len(headers) :]
        chunk_size = len(remaining) // max_concurrent_reads + 1
        chunks = [
            remaining[start : start + chunk_size]
            for start in range(0, len(remaining), chunk_size)
        ]
        with ThreadPoolExecutor(max_concurrent_reads) as pool:
            results = pool.map(
                lambda chunk: [read_with_retry(path) for path in chunk], chunks
            )
            headers += [header for chunk in results for header in chunk]
        return pa.array(headers, pa.binary())

    # Prevents the optimizer from duplicating the reads or moving them ahead of a filter.
    return read_batch.asNondeterministic()
