from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dotmend.operators.keyed import DELETE_FLAG
from dotmend.schema import CATALOG, HITS
from dotmend.sources import scratch
from dotmend.sources.tables import SchemaError
from dotmend.sources.warehouse import Target, Warehouse
from tests.support import (
    list_data_files,
    file,
    frame,
    make_hit,
    read_published,
    values,
    write_source,
)


@pytest.fixture
def tables(spark, source, target):
    files = [file(1, "a"), file(1, "b", workspace_id=2)]
    return Target(
        spark,
        write_source(source, file_catalog=files, search_hits=[make_hit()]),
        target,
    )


def test_target_overrides_source_only_for_published_tables(
    spark, tables, source, target
):
    tables.publish({CATALOG: frame(spark, CATALOG, [file(5, "new")])})
    assert read_published(spark, target, CATALOG, "filename") == ["new"]
    assert read_published(spark, source, CATALOG, "filename") == ["a", "b"]
    assert read_published(spark, target, HITS, "document_id") == [1]


@pytest.mark.parametrize("rows", [[], [file(1, "a")]])
def test_partitioned_catalog_preserves_column_types(spark, tables, target, rows):
    tables.publish({CATALOG: frame(spark, CATALOG, rows)})
    assert (
        Warehouse(spark, target).read(CATALOG).dtypes
        == frame(spark, CATALOG, []).dtypes
    )
    assert len(list(Path(target).glob("file_catalog/*/workspace_id=1"))) == len(rows)


def test_multi_table_publish_is_atomic(spark, tables, target):
    tables.publish({CATALOG: tables.read(CATALOG)})
    failing_df = tables.read(HITS).withColumn(
        "search_id", F.raise_error("lost").cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        tables.publish({CATALOG: frame(spark, CATALOG, []), HITS: failing_df})
    assert read_published(spark, target, CATALOG, "filename") == ["a", "b"]


def test_second_publish_from_same_base_version_is_rejected(spark, tables, target):
    concurrent_writer = tables.reopened()
    tables.publish(marks={"by": "first"})
    with pytest.raises(FileExistsError):
        concurrent_writer.publish(marks={"by": "second"})
    assert Warehouse(spark, target).marks == {"by": "first"}


def test_reader_has_snapshot_isolation(spark, tables, target):
    tables.publish({HITS: frame(spark, HITS, [make_hit(2)])})
    reader = Warehouse(spark, target)
    tables.publish({HITS: frame(spark, HITS, [make_hit(3)])})
    assert values(reader.read(HITS), "document_id") == [2]


def test_merges_and_appends_apply_incrementally(spark, tables, target):
    def merge_row(row, is_deleted=False):
        changes_df = frame(spark, CATALOG, [row]).withColumn(
            DELETE_FLAG, F.lit(is_deleted)
        )
        tables.publish(merge={CATALOG: changes_df})
        return values(tables.read(CATALOG), "filename")

    assert merge_row(file(2, "c")) == ["a", "b", "c"]
    assert merge_row(file(1, "a"), is_deleted=True) == ["b", "c"]
    assert merge_row(file(1, "d")) == ["b", "c", "d"]
    assert merge_row(file(2, "e")) == ["b", "d", "e"]
    assert merge_row(file(2, "e"), is_deleted=True) == ["b", "d"]
    tables.publish(append={CATALOG: frame(spark, CATALOG, [file(2, "f")])})
    assert values(tables.read(CATALOG), "filename") == ["b", "d", "f"]
    assert len(list_data_files(target, "file_catalog/*/workspace_id=2")) == 1


def test_repeated_appends_write_each_row_once(spark, tables, target):
    for document in range(2, 42):
        tables.publish(append={HITS: frame(spark, HITS, [make_hit(document)])})
    assert read_published(spark, target, HITS, "document_id") == list(range(1, 42))
    assert (
        sum(pq.read_metadata(path).num_rows for path in list_data_files(target)) == 41
    )


def test_target_rejects_different_source(spark, tables, source, target, tmp_path):
    tables.publish()
    (tmp_path / "link").symlink_to(source)
    Target(spark, str(tmp_path / "link"), target)
    with pytest.raises(ValueError, match="belongs to the source"):
        Target(spark, write_source(f"{source}2"), target)


@pytest.mark.parametrize(
    "place", ["source", "source/out", ".", "link/out", "other/../source"]
)
def test_target_rejects_path_overlapping_source(spark, source, tmp_path, place):
    (tmp_path / "link").symlink_to(write_source(source))
    with pytest.raises(ValueError, match="overlaps"):
        Target(spark, source, f"file://{tmp_path}/{place}")
    Target(spark, source, f"{source}2")


def test_target_rejects_path_overlapping_upstream_source(spark, tables, source, target):
    tables.publish()
    with pytest.raises(ValueError, match="overlaps"):
        Target(spark, target, source)


def test_missing_and_mistyped_columns_raise_schema_error(spark, source):
    catalog_df = frame(spark, CATALOG, [file(1, "a")]).drop("location")
    catalog_df.withColumn("file_type", F.lit("1")).write.parquet(
        f"{source}/file_catalog.parquet"
    )
    for read in Warehouse.read, Warehouse.stream:
        with pytest.raises(
            SchemaError, match="file_type is string.*location is missing"
        ):
            read(Warehouse(spark, source), CATALOG)


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert (
        scratch.materialize(spark.range(1))
        .inputFiles()[0]
        .startswith(checkpoint_dir.as_uri())
    )
    with scratch.scratch_scope():
        df = scratch.materialize(spark.range(1))
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(checkpoint_dir) and data_file.exists()
    assert not data_file.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
