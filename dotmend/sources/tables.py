"""Read and write individual tables, enforcing their declared schemas."""

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from dotmend.schema import WORKSPACE_KEY, Table
from dotmend.sources.paths import Folder

_INTEGER_TYPES = (ByteType(), ShortType(), IntegerType(), LongType())


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def enforce_schema(frame: DataFrame, table: Table) -> DataFrame:
    """Validate a DataFrame against a table's schema and align it to the declared column order.

    Narrower integer types are upcast, since ids from partition inference and from databases can
    have narrower types. A missing column or any other type mismatch raises ``SchemaError``.
    """
    if table.schema is None:
        return frame
    actual = {field.name: field.dataType for field in frame.schema}
    expected = {field.name: field.dataType for field in table.schema}
    errors = [
        (
            f"{name} is {actual[name].simpleString()} instead of {data_type.simpleString()}"
            if name in actual
            else f"{name} is missing"
        )
        for name, data_type in expected.items()
        if not _is_compatible_type(actual.get(name), data_type)
    ]
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")
    if list(actual.items()) == list(expected.items()):
        return frame
    extra_fields = [
        f for f in frame.schema if table.open_ended and f.name not in expected
    ]
    return frame.to(StructType([*table.schema, *extra_fields]))


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    if actual in _INTEGER_TYPES and expected in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(actual) <= _INTEGER_TYPES.index(expected)
    return actual == expected


def scan_table(
    spark: SparkSession,
    path: str,
    table: Table,
    partition_dirs: Collection[str] | None = None,
) -> DataFrame:
    """Read a table from a Parquet file or directory, optionally only the given partitions.

    The file schema is validated rather than overridden. Otherwise Spark would fill a missing
    column with nulls, silently turning a repair into a no-op.
    """
    if partition_dirs is None:
        return enforce_schema(spark.read.parquet(path), table)
    if not partition_dirs:
        return empty_table(spark, table.schema)
    paths = [f"{path}/{partition_dir}" for partition_dir in partition_dirs]
    return enforce_schema(spark.read.option("basePath", path).parquet(*paths), table)


def stream_table(
    spark: SparkSession,
    path: str,
    table: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest unprocessed files first.

    Existing files must match the table's schema. The directory may be empty.
    """
    try:
        schema = scan_table(spark, path, table).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = table.schema
    # By default, Spark ignores new files with a timestamp over a week older than the latest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if (location := Folder(spark, path)).is_file():
        # The file stream source accepts a single file only if its path is a glob.
        parent, name = location.uri.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def write_table(
    frame: DataFrame, path: str, table: Table, in_place: DataFrame | None = None
) -> None:
    """Write a table to a directory that does not exist yet.

    ``in_place`` holds additional rows that were read directly from workspace partitions and can
    therefore be written back without a shuffle.
    """
    if table.by_workspace:
        # Rebalance to split large workspaces across tasks and avoid tiny files for small ones.
        frame = frame.hint("rebalance", *WORKSPACE_KEY)
    if in_place is not None:
        frame = frame.unionByName(in_place)
    frame.write.parquet(path, partitionBy=WORKSPACE_KEY if table.by_workspace else None)


def write_bulk(frame: DataFrame, path: str) -> None:
    """Write highly repetitive rows, already grouped by workspace per task, without a shuffle."""
    # Unlike the default codec, zstd stores long runs of repeated data as compactly as short ones.
    frame.write.parquet(path, partitionBy=WORKSPACE_KEY, compression="zstd")
