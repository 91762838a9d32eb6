"""Tests for the state that worklist jobs write to their target and how they resume from it."""

from pathlib import Path

import pytest

from dotmend.operators.selection import JobScope
from dotmend.plans import batches
from dotmend.plans.queue import submit_jobs
from dotmend.plans.search import refresh_saved_search_hits
from dotmend.schema import CATALOG, QUARANTINE, QUEUE, WORKLIST
from tests.support import (
    make_timestamp,
    list_data_files,
    append_source_files,
    file,
    make_hit,
    item,
    job,
    read_published,
    make_request,
    stopped,
    values,
    write_source,
)

FILES = [file(1, "a"), file(2, "b", "gone"), file(3, "c", "tiff"), file(4, "d", "png")]
REPAIRED_NAMES = ["a.jpg", "b", "c.tif", "d."]


@pytest.fixture
def state(spark, target):
    def read_state():
        return (
            read_published(spark, target, CATALOG, "filename"),
            read_published(
                spark, target, WORKLIST, "job_id", "file_id", "status", "error"
            ),
        )

    return read_state


def make_source_with_jobs(source, *items):
    """Write a source where jobs 1 and 2 match all files, 3 has no search, 4 failed and 5 completed."""
    jobs = [job(1), job(2, 2), job(3, search_id=None), job(4, 5), job(5, 4)]
    return write_source(
        source,
        file_catalog=FILES,
        search_hits=[make_hit()],
        job_queue=jobs,
        job_worklist=list(items),
    )


def test_steps_resume_from_previous_state_until_jobs_complete(
    spark, source, target, state
):
    make_source_with_jobs(source, item(9, "kept", 4, job_id=4))

    def run_step():
        batches.run_repair_step(spark, source, target, batch_size=3)
        return read_published(spark, target, QUEUE, "job_id", "status")

    assert run_step() == [(1, 2), (2, 2), (4, 5)]
    assert state()[0] == ["a.jpg", "b", "c.tif", "d"]
    assert run_step() == [(1, 2), (2, 2), (4, 5)]
    assert run_step() == [(4, 5)]
    remaining_items = [
        (1, 2, 5, "unreadable"),
        (2, 2, 5, "unreadable"),
        (4, 9, 4, None),
    ]
    assert state() == (REPAIRED_NAMES, remaining_items)


@pytest.mark.parametrize(
    "batch_size, log",
    [
        (2, [(1, 1, 1, 2, 2), (2, 2, 0, 0, 2), (3, 0, 0, 0, 4)]),
        (5, [(1, 3, 1, 0, 2), (2, 0, 0, 0, 4)]),
    ],
)
def test_drain_final_state_is_independent_of_batch_size(
    spark, source, target, state, batch_size, log
):
    make_source_with_jobs(
        source, item(1, "a.jpg", 3), item(2, "b", 1, "gone"), item(9, "old.jpg", 4)
    )
    with stopped():
        batches.drain_job_queue(spark, source, target)
    result = batches.drain_job_queue(spark, source, target, batch_size=batch_size)
    expected = [(1, job_id, *entry) for job_id in (1, 2) for entry in log] + [
        (1, 3, 1, 0, 0, 0, 4)
    ]
    assert values(result) == expected
    assert state() == (
        REPAIRED_NAMES,
        [(1, 2, 5, "unreadable"), (2, 2, 5, "unreadable")],
    )
    assert read_published(spark, target, QUEUE, "job_id") == [4]


def test_individual_steps_compose_into_a_repair(spark, source, target, state):
    write_source(
        source,
        file_catalog=FILES,
        search_hits=[make_hit(), make_hit()],
        job_queue=[job()],
    )
    for _ in range(2):
        assert values(batches.populate_worklist(spark, source, target), "file_id") == [
            1,
            2,
            3,
            4,
        ]
    assert values(batches.claim_next_batch(spark, source, target, 2), "file_id") == [
        1,
        2,
    ]
    assert values(batches.claim_next_batch(spark, source, target, 1), "file_id") == [3]
    batches.record_batch_results(spark, source, target)
    with stopped():
        batches.commit_ready_renames(spark, source, target)
    assert state()[0] == ["a", "b", "c", "d"]
    batches.commit_ready_renames(spark, source, target)
    assert state() == (
        ["a.jpg", "b", "c.tif", "d"],
        [(1, 2, 5, "unreadable"), (1, 4, 0, None)],
    )


def test_populate_worklist_creates_missing_table(spark, source, target):
    append_source_files(
        source, file_catalog=FILES, search_hits=[make_hit()], job_queue=[job()]
    )
    assert values(batches.populate_worklist(spark, source, target), "status") == [0] * 4


def test_worklist_uses_saved_search_hits_from_last_refresh(spark, source, target):
    write_source(
        source,
        file_catalog=[file(1, "a"), file(2, "b", document_id=2)],
        case_documents=[{"workspace_id": 1, "document_id": 1, "doc_kind": "scan"}],
        saved_searches=[{"workspace_id": 1, "search_id": 1, "doc_kind": "scan"}],
        job_queue=[job()],
    )
    refresh_saved_search_hits(spark, source, target)
    append_source_files(
        source,
        case_documents=[{"workspace_id": 1, "document_id": 2, "doc_kind": "scan"}],
    )
    assert values(batches.populate_worklist(spark, source, target), "file_id") == [1]
    assert values(refresh_saved_search_hits(spark, source, target), "document_id") == [
        1,
        2,
    ]


def test_resuming_interrupted_jobs_is_idempotent(spark, source, target, state):
    interrupted_items = [
        item(1, "a.jpg", 3),
        item(2, "b", 1, "gone"),
        item(3, "c", 1, "tiff"),
    ]
    make_source_with_jobs(
        source, *interrupted_items, item(3, "z", 0, job_id=2), item(4, "d", 0, job_id=4)
    )
    for _ in range(2):
        result = batches.resume_interrupted_jobs(spark, source, target)
        expected = [("a.jpg", 1), ("b", None), ("d", None), ("z.jpg", 2)]
        assert values(result, "filename", "applied_job_id") == expected
        assert state()[1] == [(1, 2, 5, "unreadable"), (4, 4, 0, None)]


def test_pilot_repair_applies_only_its_own_batch(spark, source, target, state):
    pending = [
        item(1, "a"),
        item(2, "b", 0, "gone"),
        item(3, "c"),
        item(1, "z", job_id=2),
    ]
    make_source_with_jobs(source, *pending, item(4, "d.", 3))
    batches.pilot_repair(spark, source, target, batch_size=2)
    remaining_items = [(1, 2, 5, "unreadable"), (1, 3, 0, None), (1, 4, 3, None)]
    assert state() == (["b", "c", "d", "z.jpg"], remaining_items)


def test_retry_keeps_only_repeated_failures_in_quarantine(spark, source, target, state):
    quarantined = [item(n, "old", 5, "gone", error="name_too_long") for n in (1, 2, 9)]
    make_source_with_jobs(
        source, *quarantined, item(1, "old", 5, job_id=2), item(3, "c")
    )
    batches.retry_quarantined(spark, source, target)
    assert state() == (
        ["a.jpg", "b", "c", "d"],
        [(1, 2, 5, "unreadable"), (1, 3, 0, None)],
    )


def test_commit_unchanged_skips_edited_files_and_retry_repairs_them(
    spark, source, target, state
):
    make_source_with_jobs(
        source, item(1, "a.jpg", 3), item(3, "before the edit.tif", 3, "tiff")
    )
    batches.commit_unchanged_renames(spark, source, target)
    assert state() == (["a.jpg", "b", "c", "d"], [(1, 3, 5, "renamed")])
    batches.retry_quarantined(spark, source, target)
    assert state() == (["a.jpg", "b", "c.tif", "d"], [])


def test_stranded_files_are_repaired_unless_assigned_to_an_open_job(
    spark, source, target, state
):
    stranded = [
        item(n, "old", 1, job_id=job_id) for n, job_id in [(1, 4), (2, 5), (3, 77)]
    ]
    make_source_with_jobs(source, *stranded, item(3, "c"))
    batches.repair_stranded_files(spark, source, target)
    assert state() == (["a.jpg", "b", "c", "d"], [(1, 3, 0, None)])
    assert read_published(spark, target, QUARANTINE, "file_id") == [2]


def test_rollback_publishes_restored_filenames(spark, source, target):
    files = [file(1, "a.jpg", size_bytes=7), file(2, "edited.jpg")]
    applied = [item(1, "a.jpg", 4), item(2, "b.jpg", 4)]
    write_source(source, file_catalog=files, job_worklist=applied)
    batches.rollback_renames(spark, source, target)
    restored = read_published(spark, target, CATALOG, "filename", "size_bytes")
    assert restored == [("a", 7), ("edited.jpg", None)]


def test_rename_applied_by_interrupted_worker_is_not_a_conflict(
    spark, source, target, state
):
    write_source(
        source, file_catalog=[file(1, "a.jpg")], job_worklist=[item(1, "a.jpg", 3)]
    )
    result = batches.commit_unchanged_renames(spark, source, target)
    assert values(result, "outcome") == ["already_applied"]
    assert state() == (["a.jpg"], [(1, 1, 4, None)])
    assert values(batches.rollback_renames(spark, source, target), "filename") == ["a"]


def test_step_defaults_to_5000_files_and_leaves_no_checkpoints(spark, source, target):
    files = [file(n, "a") for n in range(5001)]
    write_source(
        source, file_catalog=files, search_hits=[make_hit()], job_queue=[job()]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    result = batches.run_repair_step(spark, source, target)
    assert values(result, "file_id", "status") == [
        *((n, 4) for n in range(5000)),
        (5000, 0),
    ]
    result = batches.run_repair_step(spark, source, target)
    assert values(result, "file_id", "status") == [(5000, 4)]
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints


def test_each_step_reads_new_files_hits_and_documents(spark, source, target, state):
    def make_document(document_id):
        return {"workspace_id": 1, "document_id": document_id, "doc_kind": "scan"}

    write_source(
        source,
        file_catalog=[
            file(1, "a"),
            file(2, "b", document_id=2),
            file(3, "c", document_id=3),
        ],
        case_documents=[make_document(1)],
        saved_searches=[{"workspace_id": 1, "search_id": 1, "doc_kind": "scan"}],
        job_queue=[job()],
    )
    refresh_saved_search_hits(spark, source, target)
    assert values(batches.run_repair_step(spark, source, target), "filename") == [
        "a.jpg"
    ]
    append_source_files(source, search_hits=[make_hit(2)])
    assert values(batches.populate_worklist(spark, source, target), "filename") == ["b"]
    append_source_files(
        source, case_documents=[make_document(3)], file_catalog=[file(4, "d")]
    )
    batches.run_repair_step(spark, source, target)
    assert state() == (["a.jpg", "b.jpg", "c.jpg", "d.jpg"], [])


def test_drain_log_persists_after_failure_and_appends_later_jobs(spark, source, target):
    write_source(
        source, file_catalog=FILES, search_hits=[make_hit()], job_queue=[job()]
    )
    with stopped(just_after=True):
        batches.drain_job_queue(spark, source, target, scope=JobScope(jobs=[(1, 1)]))
    written_files = list_data_files(target)
    log = [(1, 1, 1, 3, 1, 0, 2), (1, 1, 2, 0, 0, 0, 4)]
    assert values(batches.drain_job_queue(spark, source, target)) == log
    assert list_data_files(target) == written_files

    append_source_files(source, job_requests=[make_request(1, 2, search_id=9)])
    submit_jobs(spark, source, target)
    assert values(batches.drain_job_queue(spark, source, target)) == [
        *log,
        (1, 2, 1, 0, 0, 0, 4),
    ]


def make_two_tenant_source(source):
    """Write two workspaces with job 1 in progress in both; in workspace 1, job 2 is older."""
    return write_source(
        source,
        file_catalog=[*FILES, file(1, "z", workspace_id=2)],
        search_hits=[make_hit(), make_hit(workspace_id=2)],
        job_queue=[
            job(1, created_on=make_timestamp(5)),
            job(2),
            job(3, 4),
            job(1, workspace_id=2),
        ],
        job_worklist=[
            item(1, "a"),
            item(3, "old.tif", 3, job_id=2),
            item(1, "z", workspace_id=2),
        ],
    )


def test_chosen_jobs_complete_without_affecting_other_jobs(
    spark, source, target, state
):
    scope = JobScope(jobs=[(1, 2)])
    with stopped():
        batches.run_chosen_jobs(
            spark, make_two_tenant_source(source), target, scope=scope
        )
    result = batches.run_chosen_jobs(spark, source, target, scope=scope)
    expected = [("a.jpg", 2), ("b", None), ("d.", 2), ("old.tif", 2)]
    assert values(result, "filename", "applied_job_id") == expected
    assert state()[1] == [(1, 1, 0, None), (1, 1, 0, None), (2, 2, 5, "unreadable")]
    assert read_published(spark, target, QUEUE, "workspace_id", "job_id") == [
        (1, 1),
        (1, 3),
        (2, 1),
    ]

    first_tenant_files = list_data_files(target, "*/*/workspace_id=1")
    batches.run_chosen_jobs(spark, source, target, scope=JobScope(workspaces=[2]))
    assert state()[0] == ["a.jpg", "b", "d.", "old.tif", "z.jpg"]
    assert list_data_files(target, "*/*/workspace_id=1") == first_tenant_files


def test_pilot_and_step_can_be_scoped_to_one_job(spark, source, target, state):
    batches.pilot_repair(
        spark, make_two_tenant_source(source), target, scope=JobScope(workspaces=[2])
    )
    assert state() == (
        ["a", "b", "c", "d", "z.jpg"],
        [(1, 1, 0, None), (2, 3, 3, None)],
    )
    batches.run_repair_step(
        spark, source, target, batch_size=1, scope=JobScope(jobs=[(1, 1)])
    )
    assert state()[0] == ["a.jpg", "b", "c", "d", "z.jpg"]
    assert read_published(spark, target, QUEUE, "status") == [0, 0, 2, 4]
