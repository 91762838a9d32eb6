"""Streaming tests across micro-batches, covering stops, restarts and late or duplicate rows."""

from pathlib import Path

import pytest
from dotmend.plans.queue import close_finished_jobs
from dotmend.plans.search import refresh_saved_search_hits
from dotmend.schema import CATALOG, QUEUE, REQUESTS
from dotmend.sources.warehouse import Target
from dotmend.statements import get_result_sql
from dotmend.streaming import monitors, repair
from dotmend.streaming.queue import start_submit_jobs
from dotmend.streaming.steps import TriggerConfig, publish_micro_batches
from tests.support import (
    make_timestamp,
    make_change,
    append_source_files,
    file,
    frame,
    make_hit,
    job,
    read_published,
    make_request,
    values,
    write_source,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(files_per_step=1)

STREAM_INPUT_TABLES = {
    "stream_repair": ["file_catalog"],
    "stream_repair_late_hits": ["file_catalog", "search_hits"],
    "stream_catalog_upsert": ["catalog_changes"],
    "stream_submit_jobs": ["job_requests"],
    "stream_daily_arrivals": ["file_catalog"],
    "stream_job_progress": ["worker_reports"],
}


def test_file_with_late_hit_is_buffered_across_restarts_and_repaired_once(
    spark, source, target
):
    def run_stream(**new_rows):
        append_source_files(source, **new_rows)
        names = values(
            repair.stream_repair_late_hits(spark, source, target), "new_filename"
        )
        return names, read_published(spark, target, repair.EARLY_FILES, "filename")

    write_source(source)
    assert run_stream(file_catalog=[file(1, "a")], search_hits=[make_hit(2)]) == (
        [],
        ["a"],
    )
    result = run_stream(
        file_catalog=[file(2, "b", document_id=2)], search_hits=[make_hit(1)]
    )
    assert (
        result
        == run_stream(search_hits=[make_hit(1, 9), make_hit(2)])
        == (["a.jpg", "b.jpg"], ["a"])
    )


def test_buffered_and_new_files_are_repaired_after_saved_search_refresh(
    spark, source, target
):
    def run_stream():
        return values(
            repair.stream_repair_late_hits(spark, source, target), "new_filename"
        )

    write_source(
        source,
        file_catalog=[file(1, "a"), file(2, "b", document_id=2)],
        case_documents=[{"workspace_id": 1, "document_id": 1}],
        saved_searches=[{"workspace_id": 1, "search_id": 1}],
    )
    assert run_stream() == []
    refresh_saved_search_hits(spark, source, target)
    assert run_stream() == ["a.jpg"]
    refresh_saved_search_hits(spark, source, target)
    append_source_files(
        source,
        file_catalog=[file(3, "c")],
        search_hits=[make_hit(1, 9), make_hit(2, 9)],
    )
    assert run_stream() == ["a.jpg", "b.jpg", "c.jpg"]


def test_out_of_order_change_does_not_restore_deleted_file(spark, source, target):
    delete_change = make_change(2, 10, 1, kind="delete")
    write_source(
        source,
        file_catalog=[file(1, "a"), file(2, "b")],
        catalog_changes=[delete_change],
    )
    repair.stream_catalog_upsert(spark, source, target)
    append_source_files(
        source,
        catalog_changes=[make_change(3, 5, 1, "older"), make_change(4, 5, 3, "c")],
    )
    assert values(repair.stream_catalog_upsert(spark, source, target), "filename") == [
        "b",
        "c.jpg",
    ]


def test_running_stream_accepts_new_request_for_purged_job_key(spark, source, target):
    rejected_request = make_request(1, 1, search_id=2)
    write_source(
        source, job_queue=[job(1, 2, owner_id=1)], job_requests=[rejected_request]
    )
    query = start_submit_jobs(
        Target(spark, source, target), TriggerConfig(every="200 milliseconds")
    )

    def submit_and_get_search_ids(*requests):
        append_source_files(source, job_requests=list(requests))
        query.processAllAvailable()
        return read_published(spark, target, QUEUE, "search_id")

    try:
        assert submit_and_get_search_ids() == [1]
        close_finished_jobs(spark, source, target)
        assert submit_and_get_search_ids(rejected_request) == []
        assert submit_and_get_search_ids(make_request(2, 1, search_id=3)) == [3]
    finally:
        query.stop()


def test_micro_batch_is_retried_after_publish_conflict(spark, source, target):
    tables = Target(
        spark, write_source(source, job_requests=[make_request(1, 1)]), target
    )
    attempts = []

    def process_batch(batch):
        attempts.append(batch.number)
        if len(attempts) == 1:
            tables.publish(marks={"rival": True})
        batch.publish(replace={REQUESTS: batch.rows})

    publish_micro_batches(
        "copy", tables.stream(REQUESTS), tables, process_batch
    ).awaitTermination()
    assert attempts == [0, 0] and tables.reopened().marks == {"rival": True, "copy": 0}


def test_stream_reads_catalog_partitioned_by_workspace(spark, source):
    catalog_df = frame(
        spark,
        CATALOG,
        [file(1, "a", workspace_id=n, added_on=make_timestamp(0)) for n in (4, 5)],
    )
    catalog_df.write.parquet(
        f"{source}/file_catalog.parquet", partitionBy="workspace_id"
    )
    counts_df = monitors.stream_daily_arrivals(spark, source)
    assert values(counts_df, "workspace_id", "n_dotless") == [(4, 1), (5, 1)]


def test_late_file_with_old_timestamp_is_not_skipped(spark, source, target):
    write_source(source, file_catalog=[file(1, "a", added_on=make_timestamp(0))])
    Path(source, "file_catalog.parquet", "0.parquet").touch()
    monitors.stream_daily_arrivals(spark, source, target)
    append_source_files(source, file_catalog=[file(2, "b", added_on=make_timestamp(0))])
    assert values(monitors.stream_daily_arrivals(spark, source, target), "n_files") == [
        2
    ]


def test_stream_starts_on_empty_source_directory(spark, source):
    Path(source, "worker_reports.parquet").mkdir(parents=True)
    assert monitors.stream_job_progress(spark, source).isEmpty()


def test_missing_checkpoint_raises_instead_of_skipping_rows(spark, source, target):
    Target(spark, write_source(source), target).publish(
        marks={monitors.DAILY_ARRIVALS.name: 3}
    )
    with pytest.raises(Exception, match="older than its published tables"):
        monitors.stream_daily_arrivals(spark, source, target)
