"""Hand-written edge cases for the jobs that monitor and maintain the queue and worklist."""

from datetime import date

from dotmend.plans import batches, queue, reporting
from tests.support import (
    make_timestamp,
    file,
    make_hit,
    item,
    job,
    make_report,
    make_request,
    values,
    write_source,
)


def test_submission_is_blocked_by_queued_job_in_any_status_but_not_by_requests(
    spark, source
):
    requests = [
        make_request(1, 1, search_id=9),
        make_request(2, 2),
        make_request(3, 1, workspace_id=2),
    ]
    requests += [make_request(4, 3), make_request(5, 3)]
    write_source(source, job_requests=requests * 2, job_queue=[job(1, 4), job(2, 5)])
    results = values(queue.check_can_submit(spark, source), "request_id", "can_submit")
    assert results == [(1, False), (2, False), (3, True), (4, True), (5, True)]


def test_queue_depth_separates_null_owner_from_grand_total(spark, source):
    jobs = [job(1), job(2, 2, owner_id=7), job(1, 5, owner_id=7, workspace_id=2)]
    write_source(source, job_queue=jobs)
    assert values(reporting.queue_depth(spark, source)) == [
        ("all", None, 3, 2, 1),
        ("owner", None, 1, 1, 1),
        ("owner", 7, 2, 1, 0),
        ("status", 0, 1, 1, 1),
        ("status", 2, 1, 1, 0),
        ("status", 5, 1, 0, 0),
        ("workspace", 1, 2, 2, 1),
        ("workspace", 2, 1, 0, 0),
    ]


def test_empty_queue_has_zero_totals(spark, source):
    assert values(reporting.queue_depth(spark, write_source(source))) == [
        ("all", None, 0, 0, 0)
    ]


def test_only_pending_files_block_job_completion(spark, source):
    items = [item(status, "a", status) for status in range(7)]
    items += [item(1, "a", 1, job_id=2), item(1, "a", job_id=3, workspace_id=2)]
    write_source(
        source, job_worklist=items * 2, job_queue=[job(1, 4), job(2, 2), job(3)]
    )
    expected = [(1, 1, 1, 2, 1, 2), (1, 2, 0, 1, 0, 4), (1, 3, 0, 0, 0, 4)]
    assert values(reporting.job_completion(spark, source)) == expected


def test_purge_removes_only_applied_items_and_duplicates(spark, source, target):
    items = [item(1, "a.jpg", 4), item(1, "a", job_id=2), item(2, "b", 5, error="x")]
    write_source(source, job_worklist=[*items, item(3, "c", 9)] * 2)
    for _ in range(2):
        assert values(batches.purge_worklist(spark, source, target)) == [
            (1, 1, 2, "b", "jpeg", 5, "x"),
            (1, 1, 3, "c", "jpeg", 9, None),
            (1, 2, 1, "a", "jpeg", 0, None),
        ]


def test_new_batch_starts_after_5000_files(spark, source):
    items = [item(2 * n, "a", location="aA"[n % 2]) for n in range(5001)]
    items += [items[0], item(1, "a", 1), item(1, "a", 3, job_id=2)]
    write_source(source, job_worklist=items[::-1])
    expected = [(1, 1, 1, 0, 9998, 5000, 2), (1, 1, 2, 10_000, 10_000, 1, 1)]
    assert values(reporting.plan_batches(spark, source)) == expected


def test_staleness_check_strips_extension_from_ready_items(spark, source):
    items = [item(1, "a.jpg", 3), item(2, "b", 3), item(3, "c.d.", 3), item(4, "d", 1)]
    items += [item(5, "e"), item(6, "f.x"), item(7, "g.jpg", 4), item(8, "h", 5)]
    files = [
        file(1, "a"),
        file(2, "b"),
        file(4, "d ", "tiff"),
        file(5, None),
        file(6, "f.x", None),
    ]
    write_source(source, job_worklist=items * 2, file_catalog=files)
    assert values(
        reporting.stale_worklist_rows(spark, source).drop("workspace_id", "job_id")
    ) == [
        (3, "deleted", "c.d", None),
        (4, "renamed", "d", "d "),
        (5, "renamed", "e", None),
        (6, "moved", "f.x", "f.x"),
    ]


def test_stranded_file_is_staged_elsewhere_only_if_unfinished_in_open_job(
    spark, source
):
    items = [item(1, "a"), item(2, "b", 1, job_id=2), item(3, "c.jpg", 3, job_id=9)]
    items += [item(4, "d", 5), item(1, "a.jpg", 3, job_id=3), item(2, "b", 5, job_id=3)]
    write_source(
        source,
        job_worklist=items * 2,
        job_queue=[job(1, 4), job(2, 5), job(3, 2), job(9, workspace_id=2)],
        file_catalog=[file(1, "a"), file(2, None)],
    )
    assert values(reporting.stranded_files(spark, source).drop("workspace_id")) == [
        (1, 1, 0, "complete", True, True),
        (2, 2, 1, "error", False, False),
        (9, 3, 3, "purged", False, False),
    ]


def test_search_audit_distinguishes_missing_hits_from_stored_criteria(spark, source):
    write_source(
        source,
        job_queue=[job(n, 4, search_id=n or None) for n in range(5)],
        search_hits=[
            make_hit(1, fetched_at=make_timestamp(3)),
            make_hit(2, fetched_at=make_timestamp(1)),
            make_hit(2),
            make_hit(1, 2),
        ],
        saved_searches=[
            {"workspace_id": w, "search_id": n} for w, n in [(1, 2), (1, 3), (2, 4)]
        ],
        case_documents=[{"workspace_id": n, "document_id": n} for n in (1, 2)],
    )
    assert values(
        reporting.search_result_audit(spark, source).drop("workspace_id")
    ) == [
        (0, 0, 0, 0, None, "no_search"),
        (1, 3, 2, 1, make_timestamp(3), "deleted_documents"),
        (2, 1, 1, 0, None, "ok"),
        (3, 0, 0, 0, None, "stored_criteria"),
        (4, 0, 0, 0, None, "no_hits"),
    ]


def test_worker_throughput_uses_only_productive_calls(spark, source):
    timings = [
        (10, 1000),
        (20, 1001),
        (30, 1002),
        (40, 6997),
        (0, 5),
        (5, 0),
        (5, None),
    ]
    calls = [
        make_report(n, 0, batch_files=n_files, elapsed_ms=ms)
        for n, (n_files, ms) in enumerate(timings)
    ]
    calls += [make_report(8, 22 * 3600 - 1, batch_files=9, elapsed_ms=9, error_text="")]
    write_source(
        source,
        worker_reports=[*calls, calls[0], make_report(9, 22 * 3600, job_id=None)],
    )
    assert values(reporting.worker_throughput(spark, source)) == [
        (1, date(2025, 3, 9), 8, 0, 1, 100, 10.0, 1001.5),
        (1, date(2025, 3, 10), 1, 1, 0, 0, None, None),
    ]
