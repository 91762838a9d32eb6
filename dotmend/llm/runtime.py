"""Cluster utilities for materializing intermediate tables and shipping the library to workers."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.sources.paths import Folder
from dotmend.sources.scratch import shared_folder

# Row limit for broadcast joins, assuming narrow rows of a few numbers or short strings.
MAX_BROADCAST_ROWS = 200_000

_WRITE_SETTINGS = {
    # Once a table is materialized in shared storage, its upstream shuffle files only waste disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.orc.compression.codec": "zstd",
    # Keep row groups small: rows are wide, and a reader may buffer a whole row group in memory.
    "parquet.block.size": str(16 << 20),
}
_LIBRARY_ARCHIVE = "dotmend-library.zip"


class Scratch:
    """A shared temporary directory for tables that truncate lineage and survive executor loss.

    It is deleted on exit when used as a context manager, and otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = Folder(spark, shared_folder(spark))
        self._name = f"dotmend-corpus-{uuid.uuid4().hex}"
        self._numbers = count()
        self._shared.make(self._name)
        self._shared.remove_at_exit(self._name)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._shared.remove(self._name)

    def new_path(self) -> str:
        """Return a new, unique URI inside the scratch directory."""
        return self._shared.child(f"{self._name}/{next(self._numbers)}")

    def store(self, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Materialize a DataFrame in the scratch directory and read it back."""
        return materialize_to_path(df, self.new_path(), format)

    def store_bucketed(
        self, df: DataFrame, key: str, n_buckets: int, shuffle: bool = True
    ) -> DataFrame:
        """Like ``store``, but bucket by ``key`` so that grouping by it needs no further shuffle.

        With ``shuffle=False``, each task writes up to one file per key, which suits tasks with
        few distinct keys.
        """
        table_name = f"dotmend_{uuid.uuid4().hex}"
        partitioned = df.repartition(n_buckets, key) if shuffle else df
        writer = partitioned.write.bucketBy(n_buckets, key)
        with _use_write_settings(self._spark):
            writer.saveAsTable(table_name, format="parquet", path=self.new_path())
        bucketed = self._spark.table(table_name)
        # Dropping an external table keeps its files, and the DataFrame retains the bucket spec.
        self._spark.sql(f"DROP TABLE {table_name}")
        return bucketed


@contextmanager
def _use_write_settings(spark: SparkSession) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in _WRITE_SETTINGS}
    try:
        for key, value in _WRITE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize_to_path(df: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Write a DataFrame to ``path``, which must not exist yet, and read it back."""
    with _use_write_settings(df.sparkSession):
        df.write.save(path, format)
    return df.sparkSession.read.load(path, format, df.schema)


def keep(df: DataFrame) -> DataFrame:
    """Materialize a result until the application ends, so its upstream tables can be deleted."""
    return Scratch(df.sparkSession).store(df)


def broadcast_by_row_count(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is small enough, and a sort-merge join otherwise.

    Expects narrow rows. This triggers a count, so ``df`` should already be materialized.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def release_memory() -> None:
    """Release unused Arrow memory to the OS, which an idle Python worker would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library so that Python workers can import it without having it installed."""
    sc = spark.sparkContext
    if any(name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        # The library was imported from an archive passed to spark-submit, so workers have it too.
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(spark, Scratch(spark).new_path())
    folder.create_bytes(_LIBRARY_ARCHIVE, buffer.getvalue())
    sc.addPyFile(folder.child(_LIBRARY_ARCHIVE))
