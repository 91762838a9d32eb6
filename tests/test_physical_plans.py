"""Use small data to check physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from dotmend import RepairOptions
from dotmend.operators import joins
from dotmend.operators.joins import lookup_join, semi_join
from dotmend.operators.renames import evaluate_files
from dotmend.operators.worklist import join_files_to_jobs
from dotmend.plans import repair, reporting
from dotmend.reports.overlaps import find_concurrent_calls
from dotmend.schema import CATALOG, HITS, QUEUE, REPORTS
from dotmend.sources import scratch, warehouse
from tests.support import (
    LARGE_DATA_CONFIG,
    append_source_files,
    get_executed_plan,
    file,
    frame,
    make_hit,
    job,
    largest_partition_fraction,
    make_report,
    settings,
    write_source,
)

NO_COALESCE_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which half of the rows share one location."""
    location_expr = "string(IF(id % 2 = 0, 0, id)) AS location"
    return spark.range(0, 8000, 1, 4).selectExpr(
        location_expr, "sha2(string(id), 512) AS filename"
    )


def test_hot_location_triggers_skew_join(spark, hot_rows):
    store = spark.range(8000).selectExpr(
        "string(id) AS location", "X'49492A' AS content"
    )
    assert "skew=true" in get_executed_plan(evaluate_files(hot_rows, store))


def test_skew_join_applies_between_aggregations_on_join_key(hot_rows):
    counts = hot_rows.groupBy("location").count()
    assert "skew=true" not in get_executed_plan(
        hot_rows.join(counts, "location").distinct()
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(hot_rows, counts, ["location"]).distinct()
    )
    assert "skew=true" in get_executed_plan(semi_join(hot_rows, hot_rows, ["location"]))


def test_plan_pushes_down_filters_prunes_columns_and_avoids_python_udfs(
    spark, data_dir
):
    plan = get_executed_plan(repair.plan_renames(spark, str(data_dir / "sf0.001")))
    assert "In(file_type, [1,3])" in plan and "Not(StringContains(filename,.))" in plan
    assert not re.search("size_bytes|added_on|fetched_at|Python", plan)


def test_small_candidate_set_prefilters_large_store_before_shuffle(
    spark, source, monkeypatch
):
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)
    store = [{"location": str(n), "content": b""} for n in range(20_000)]
    write_source(
        source,
        file_catalog=[file(1, "a", "7")],
        file_store=store,
        search_hits=[make_hit()],
    )
    plan = get_executed_plan(repair.plan_renames(spark, source))
    assert re.search(r"BroadcastHashJoin \[xxhash64\(location.*LeftSemi", plan)


def test_file_read_udf_runs_once_after_filter_dedup_and_repartition(spark, source):
    write_source(
        source, file_catalog=[file(1, "a"), file(2, "b")], search_hits=[make_hit()]
    )
    plan = get_executed_plan(
        repair.plan_renames(spark, source, RepairOptions(locate=F.lower))
    )
    _, udf_input_plan = plan.split("ArrowEvalPython")
    assert re.search(
        r"(?s)REPARTITION_BY_NUM.*HashAggregate\(keys=\[_path.*LeftSemi", udf_input_plan
    )


def test_dry_run_writes_nothing_regardless_of_table_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(scratch, "shared_folder", None)
    assert repair.plan_renames(spark, str(data_dir / "sf0.001")).count() > 0
    assert reporting.repair_funnel(spark, str(data_dir / "sf0.001")).count() > 0


def test_staging_many_jobs_on_one_large_document_avoids_partition_skew(spark):
    files = frame(spark, CATALOG, [file(n, "a") for n in range(300)])
    jobs = frame(spark, QUEUE, [job(n) for n in range(1000)])
    with settings(spark, NO_COALESCE_CONFIG):
        staged = join_files_to_jobs(
            files, frame(spark, HITS, [make_hit(), make_hit()]), jobs
        )
        assert staged.distinct().count() == staged.count() == 300_000
        assert largest_partition_fraction(staged) <= 0.25


def test_pairing_many_overlapping_calls_of_one_job_avoids_partition_skew(spark):
    calls = [make_report(n, 100, worker_id=n % 2, elapsed_ms=1000) for n in range(1200)]
    with settings(spark, NO_COALESCE_CONFIG):
        pairs = find_concurrent_calls(frame(spark, REPORTS, calls))
        assert pairs.distinct().count() == pairs.count() == 600 * 600
        assert largest_partition_fraction(pairs) <= 0.25


def test_catalog_partitioned_by_workspace_avoids_full_shuffle(
    spark, source, target, monkeypatch
):
    files = [file(1, "a"), file(2, "b.jpg"), file(1, "c", workspace_id=2)]
    write_source(source, file_catalog=files, job_queue=[job()])
    repair.repair_catalog(spark, source, target)
    append_source_files(source, search_hits=[make_hit()])
    write_table = warehouse.write_table
    shuffled_counts = {}

    def spy_write_table(rows, path, table, in_place):
        shuffled_counts[table] = rows.count()
        write_table(rows, path, table, in_place)

    monkeypatch.setattr(warehouse, "write_table", spy_write_table)
    assert repair.repair_catalog(spark, source, target).count() == 3
    assert shuffled_counts[CATALOG] == 1
