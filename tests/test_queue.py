from datetime import UTC, datetime, timedelta

from dotmend.plans import queue
from dotmend.schema import CATALOG, QUARANTINE, QUEUE
from tests.support import (
    file,
    make_hit,
    job,
    read_published,
    make_report,
    make_request,
    stopped,
    values,
    write_source,
)


def test_created_on_is_set_once_to_current_utc_time(spark, source, target):
    write_source(source, job_requests=[make_request(1, 7)])
    [created_on] = values(queue.submit_jobs(spark, source, target), "created_on")
    assert abs(created_on.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )
    assert values(queue.submit_jobs(spark, source, target), "created_on") == [
        created_on
    ]


def test_job_key_is_reusable_only_after_purge(spark, source, target):
    write_source(
        source,
        job_queue=[job(1, 2, owner_id=1)],
        job_requests=[make_request(1, 1, search_id=2)],
        worker_reports=[
            make_report(1, 5, status=4),
            make_report(2, 9, status=2, worker_id=2),
        ],
    )
    assert values(queue.apply_status_reports(spark, source, target), "status") == [4]
    assert values(queue.submit_jobs(spark, source, target), "search_id", "status") == [
        (1, 4)
    ]
    assert queue.close_finished_jobs(spark, source, target).isEmpty()
    assert values(queue.submit_jobs(spark, source, target), "search_id", "status") == [
        (2, 0)
    ]


def test_jobs_accepted_before_interruption_complete_on_rerun(spark, source, target):
    write_source(
        source,
        file_catalog=[file(1, "a"), file(2, "b", "gone")],
        search_hits=[make_hit()],
        job_queue=[job(1, 4), job(3, 2)],
        job_requests=[make_request(1, 1), make_request(2, 2), make_request(3, 3)],
    )
    with stopped(at_publication=2):
        queue.submit_and_repair(spark, source, target)
    assert read_published(spark, target, QUEUE, "job_id", "status") == [
        (1, 0),
        (2, 0),
        (3, 2),
    ]
    assert read_published(spark, target, CATALOG, "filename") == ["a", "b"]

    result = queue.submit_and_repair(spark, source, target)
    assert values(result, "job_id", "n_jpg", "n_failed") == [(1, 1, 1), (2, 1, 1)]
    assert read_published(spark, target, QUEUE, "job_id") == [3]
    assert read_published(spark, target, CATALOG, "filename") == ["a.jpg", "b"]
    assert read_published(spark, target, QUARANTINE, "filename") == ["b"]
