"""Helpers for building small test datasets and comparing results."""

import os
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from dotmend.schema import PLATFORM_TABLES, Table
from dotmend.sources.paths import Folder
from dotmend.sources.warehouse import Warehouse
from dotmend.statements import with_shared_ctes

JPEG = bytes.fromhex("FFD8FFE000104A4649460001")
EXIF = bytes.fromhex("FFD8FFE100184578")
TIFF = bytes.fromhex("49492A00080000000E00")
PNG = bytes.fromhex("89504E470D0A1A0A")

# Default stored files for every source; the location "gone" has no stored file.
CONTENTS = {
    "jpeg": JPEG,
    "exif": EXIF,
    "tiff": TIFF,
    "png": PNG,
    "empty": b"",
    "locked": None,
}
STORED_FILES = [
    {"location": location, "content": content} for location, content in CONTENTS.items()
]

# Makes Spark plan queries over a few kilobytes as if they were gigabytes.
LARGE_DATA_CONFIG = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.maxMetadataStringLength": "1000",
}

_TABLES = {table.name: table for table in PLATFORM_TABLES}


def make_timestamp(seconds: float) -> datetime:
    """Return a timestamp ``seconds`` after the start of the test time zone's DST gap."""
    return datetime(2025, 3, 9, 2) + timedelta(seconds=seconds)


def file(file_id, filename, location="jpeg", **other) -> dict:
    fields = {"file_id": file_id, "filename": filename, "location": location}
    return {"workspace_id": 1, "document_id": 1, "file_type": 1} | fields | other


def make_hit(document_id=1, search_id=1, **other) -> dict:
    return {
        "workspace_id": 1,
        "search_id": search_id,
        "document_id": document_id,
    } | other


def job(job_id=1, status=0, **other) -> dict:
    timestamps = {
        "created_on": make_timestamp(0),
        "last_modified_on": make_timestamp(0),
    }
    return (
        {"workspace_id": 1, "job_id": job_id, "search_id": 1, "status": status}
        | timestamps
        | other
    )


def item(file_id, filename, status=0, location="jpeg", **other) -> dict:
    fields = {
        "file_id": file_id,
        "filename": filename,
        "location": location,
        "status": status,
    }
    return {"workspace_id": 1, "job_id": 1} | fields | other


def make_request(request_id, job_id, seconds=0, **other) -> dict:
    fields = {
        "request_id": request_id,
        "job_id": job_id,
        "requested_at": make_timestamp(seconds),
    }
    return {"workspace_id": 1, "search_id": 1} | fields | other


def make_report(report_id, seconds, **other) -> dict:
    fields = {"report_id": report_id, "reported_at": make_timestamp(seconds)}
    return {"worker_id": 1, "workspace_id": 1, "job_id": 1} | fields | other


def make_change(
    change_id, seconds, file_id, filename=None, kind="update", **other
) -> dict:
    entry = {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": make_timestamp(seconds),
    }
    if kind == "delete":
        return entry | {"workspace_id": 1, "file_id": file_id}
    return entry | file(file_id, filename, **other)


def write_source(folder: str, **tables: list[dict]) -> str:
    """Write all platform tables. Omitted tables are empty, except for the default file store."""
    append_source_files(
        folder, **dict.fromkeys(_TABLES, []) | {"file_store": STORED_FILES} | tables
    )
    return folder


def append_source_files(folder: str, **tables: list[dict]) -> None:
    """Append one Parquet file to each given table, with a later mtime than its existing files."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        # Write to a hidden path first so that a running stream never reads a partial file.
        temp_path = table_dir / "_draft"
        pq.write_table(_to_arrow(_TABLES[name], rows), temp_path)
        os.utime(temp_path, (1e9 + file_index, 1e9 + file_index))
        temp_path.rename(table_dir / f"{file_index}.parquet")


def frame(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), table.schema)


def _to_arrow(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, nulls first, or as scalars if one column is requested."""
    collected = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def read_published(
    spark: SparkSession, folder: str, table: Table, *columns: str
) -> list:
    return values(Warehouse(spark, folder).read(table), *columns)


def list_data_files(folder: str, pattern: str = "*") -> set[Path]:
    """Return the Parquet files of all versions of the target tables matching ``pattern``."""
    return set(Path(folder).glob(f"{pattern}/**/*.parquet"))


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def bag(table: pa.Table) -> Counter:
    """Return a table's rows as a multiset, with floats rounded to 12 significant digits."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in _TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query(folder: str, statement: str) -> list[tuple]:
    """Run a SQL statement that may reference the shared CTEs and return its rows."""
    table = run_sql(folder, with_shared_ctes(statement))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = bag(actual)
    expected_rows = bag(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


@contextmanager
def side_by_side(
    context: pytest.FixtureRequest, run: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` for each ``name`` that the module's selected tests are parametrized with.

    Jobs run concurrently because small jobs spend most of their time in single-threaded planning.
    """
    tests = [test for test in context.session.items if test.module is context.module]
    names = dict.fromkeys(
        t.callspec.params["name"] for t in tests if "name" in t.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(lambda n: run(n).toArrow(), name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped(at_publication: int = 1, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before, or just after, a run's commit number ``at_publication``."""
    create_text, calls = Folder.create_text, []

    def create_or_fail(folder: Folder, name: str, text: str) -> None:
        calls.append(name)
        if len(calls) != at_publication or just_after:
            create_text(folder, name, text)
        if len(calls) == at_publication:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "create_text", create_or_fail)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Execute a DataFrame and sum a metric over plan nodes whose name starts with ``operator``."""

    def sum_subtree(plan) -> int:
        node_value = (
            plan.metrics().apply(metric).value()
            if plan.nodeName().startswith(operator)
            else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(i)) for i in range(plan.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
        return sum_subtree(df._jdf.queryExecution().executedPlan())
