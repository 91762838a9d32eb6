"""Test catalog repair while the platform concurrently inserts, updates and deletes files."""

from pathlib import Path

import pytest

from dotmend.plans import live
from dotmend.plans.changes import merge_catalog_changes
from dotmend.schema import CATALOG, QUARANTINE, QUEUE, WORKLIST
from dotmend.sources.warehouse import Target, Warehouse
from tests.support import (
    make_change,
    list_data_files,
    append_source_files,
    file,
    make_hit,
    job,
    read_published,
    stopped,
    values,
    write_source,
)


@pytest.mark.parametrize("just_after", [False, True])
def test_renames_are_preserved_only_if_updates_keep_original_name(
    spark, source, target, just_after
):
    write_source(
        source,
        file_catalog=[*map(file, range(1, 6), "abcde"), file(6, "f", "gone")],
        search_hits=[make_hit()],
        job_queue=[job(), job(2, 5)],
        catalog_changes=[
            make_change(1, 1, 2, "b", location="tiff", size_bytes=9),
            make_change(2, 1, 3, "edited"),
            make_change(3, 1, 4, "d.jpg"),
            make_change(5, 1, 5, kind="delete"),
            make_change(4, 1, 5, "e"),
            make_change(6, 1, 6, "f"),
            make_change(7, 1, 7, "g", kind="insert"),
        ],
    )

    def run():
        result = live.repair_live_catalog(spark, source, target)
        return values(result, "file_id", "filename", "size_bytes", "repaired_in")

    with stopped(at_publication=2, just_after=just_after):
        run()
    assert read_published(spark, target, QUEUE, "job_id") == (
        [2] if just_after else [1, 2]
    )
    expected = [
        (1, "a.jpg", None, 1),
        (2, "b.jpg", 9, 1),
        (3, "edited.jpg", None, 2),
        (4, "d.jpg", None, None),
        (6, "f", None, None),
        (7, "g.jpg", None, 2),
    ]
    assert run() == expected
    failures = read_published(spark, target, WORKLIST, "file_id", "status", "error")
    assert failures == [(6, 5, "unreadable")]

    files_before = list_data_files(target)
    assert run() == expected and list_data_files(target) == files_before
    append_source_files(
        source,
        catalog_changes=[
            make_change(8, 2, 7, "g", size_bytes=1),
            make_change(9, 0, 5, "late"),
        ],
    )
    assert run() == [*expected[:-1], (7, "g.jpg", 1, 2)]


def test_hits_and_full_catalog_are_searched_once_per_run(
    spark, source, target, monkeypatch
):
    searched_ids, resolve_calls = [], []
    find_candidates = live.find_candidates
    resolve_searches = live.resolve_searches

    def spy_find_candidates(files, *args):
        searched_ids.append(values(files, "file_id"))
        return find_candidates(files, *args)

    def spy_resolve_searches(tables, jobs):
        resolve_calls.append(jobs)
        return resolve_searches(tables, jobs)

    monkeypatch.setattr(live, "find_candidates", spy_find_candidates)
    monkeypatch.setattr(live, "resolve_searches", spy_resolve_searches)
    write_source(
        source,
        file_catalog=[file(1, "a"), file(2, "b"), file(3, "c", document_id=2)],
        search_hits=[make_hit()],
        job_queue=[job()],
        catalog_changes=[make_change(1, 1, 2, "new")],
    )
    files = live.repair_live_catalog(spark, source, target)
    assert values(files, "filename", "repaired_in") == [
        ("a.jpg", 1),
        ("c", None),
        ("new.jpg", 2),
    ]
    assert searched_ids == [[1, 2, 3], [2]] and len(resolve_calls) == 1


@pytest.mark.parametrize(
    "late, replaces",
    [
        ({"search_hits": [make_hit(2)]}, False),
        ({"search_hits": [make_hit(2)]}, True),
        ({"job_queue": [job(2, search_id=2)]}, False),
    ],
)
def test_processes_data_arriving_between_passes(
    spark, source, target, monkeypatch, late, replaces
):
    original_reopened = Target.reopened

    def append_and_reopen(tables):
        append_source_files(source, **late)
        if replaces:
            hits_dir = Path(source, "search_hits.parquet")
            (hits_dir / "1.parquet").replace(hits_dir / "0.parquet")
        return original_reopened(tables)

    monkeypatch.setattr(Target, "reopened", append_and_reopen)
    catalog = [file(1, "a"), file(2, "b", document_id=2)]
    write_source(
        source,
        file_catalog=catalog,
        search_hits=[make_hit(), make_hit(2, 2)],
        job_queue=[job()],
    )
    files = live.repair_live_catalog(spark, source, target)
    assert values(files, "filename", "repaired_in") == [("a.jpg", 1), ("b.jpg", 2)]


def test_both_passes_preserve_nulls_and_duplicate_rows(spark, source, target):
    write_source(
        source,
        file_catalog=[
            file(None, "a"),
            file(1, None),
            *[file(2, "b.jpg")] * 2,
            file(3, "c", None),
        ],
        search_hits=[make_hit(), make_hit(), make_hit(None)],
        job_queue=[job(), job(2, search_id=None)],
        catalog_changes=[
            *[make_change(1, 1, 4, "")] * 2,
            make_change(2, 1, 3, "c"),
            make_change(3, 1, 5, "e", document_id=None),
            make_change(4, 1, 6, "f", kind=None),
        ],
    )
    files = live.repair_live_catalog(spark, source, target)
    assert values(files, "file_id", "filename", "repaired_in") == [
        (None, "a", None),
        (1, None, None),
        *[(2, "b.jpg", None)] * 2,
        (3, "c", None),
        (4, ".jpg", 2),
        (5, "e", None),
        (6, "f.jpg", 2),
    ]


def test_appends_new_files_without_restoring_deleted_files(spark, source, target):
    def run():
        return values(
            live.repair_new_arrivals(spark, source, target), "file_id", "new_filename"
        )

    write_source(
        source,
        file_catalog=[file(1, "a"), file(2, "b")],
        search_hits=[make_hit()],
        job_queue=[job()],
        catalog_changes=[make_change(1, 1, 2, kind="delete")],
    )
    assert run() == [(1, "a.jpg"), (2, "b.jpg")]
    files_before = set(merge_catalog_changes(spark, source, target).inputFiles())
    append_source_files(
        source,
        file_catalog=[file(3, "c"), file(4, "d", "gone"), file(5, "e", document_id=2)],
    )
    assert (run(), run()) == ([(3, "c.jpg"), (4, None)], [])
    assert read_published(spark, target, CATALOG, "filename") == [
        "a.jpg",
        "c.jpg",
        "d",
        "e",
    ]
    assert read_published(spark, target, QUARANTINE, "file_id") == [4]
    assert files_before < set(Warehouse(spark, target).read(CATALOG).inputFiles())
