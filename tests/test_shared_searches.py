"""Test that jobs sharing a search each get all their items without redundant shuffles or writes."""

import random

import pytest

from dotmend.operators import joins, worklist
from dotmend.plans import batches, live
from dotmend.schema import CATALOG, HITS, QUEUE, WORKLIST
from dotmend.sources import warehouse
from tests.support import (
    make_change,
    file,
    frame,
    make_hit,
    item,
    job,
    read_published,
    values,
    write_source,
)

JOBS = range(1, 21)


@pytest.fixture
def handled(monkeypatch) -> list[int]:
    """Record how many rows are materialized to build a worklist or shuffled to write it."""
    row_counts = []
    materialize = worklist.materialize
    write_table = warehouse.write_table

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    def write_and_count(df, path, table, in_place):
        write_table(df, path, table, in_place)
        if table is WORKLIST:
            row_counts.append(
                df.sparkSession.read.schema(df.schema).parquet(path).count()
            )

    monkeypatch.setattr(joins, "MIN_BULK_ROWS", 10, raising=False)
    monkeypatch.setattr(joins, "BULK_TILE_ROWS", 200, raising=False)
    monkeypatch.setattr(worklist, "materialize", materialize_and_count)
    monkeypatch.setattr(warehouse, "write_table", write_and_count)
    return row_counts


def test_repair_step_fans_out_files_to_jobs_only_on_write(
    spark, source, target, handled
):
    write_source(
        source,
        file_catalog=[file(0, "a", "gone"), *(file(n, "a") for n in range(1, 30))],
        search_hits=[make_hit(), make_hit(search_id=2)],
        job_queue=[job(0, search_id=2), *map(job, JOBS)],
        job_worklist=[
            item(1, "a", 5, job_id=1),
            item(2, "b", job_id=20),
            item(1, "a", job_id=99),
        ],
    )
    first_batch = {0: ("a", 5), 1: ("a.jpg", 4), 2: ("a.jpg", 4)}
    expected = {
        (j, n): first_batch.get(n, ("a", 0)) for j in (0, *JOBS) for n in range(30)
    }
    expected |= {(1, 1): ("a", 5), (1, 3): ("a.jpg", 4), (20, 2): ("b.jpg", 4)}
    expected = [(*key, *state) for key, state in expected.items()]
    columns = "job_id", "file_id", "filename", "status"

    assert (
        values(batches.run_repair_step(spark, source, target, batch_size=3), *columns)
        == expected
    )
    remaining = [row for row in expected if row[-1] != 4]
    assert read_published(spark, target, WORKLIST, *columns) == [
        *remaining,
        (99, 1, "a", 0),
    ]
    names = read_published(spark, target, CATALOG, "file_id", "filename")
    assert names == list(enumerate(["a", "a.jpg", "b.jpg", "a.jpg", *["a"] * 26]))
    assert max(handled) <= 60


def test_staged_batch_selects_lowest_pending_file_ids_for_any_existing_worklist(spark):
    rng = random.Random(1)
    jobs = [job(j, search_id=rng.choice([1, 1, 2, 3, None])) for j in range(150)]
    files = [file(n, "a", document_id=1 + (n % 5 == 0)) for n in range(2, 22, 2)]
    existing_items = [
        item(n, "a", rng.choice([0, 0, 1, 3, 4, 5]), job_id=j)
        for j in range(150)
        for n in rng.sample(range(24), rng.choice([0, 1, 5, 15, 24]))
    ]
    tables = (
        (WORKLIST, existing_items),
        (CATALOG, files),
        (HITS, [make_hit(), make_hit(2), make_hit(2, 2)]),
        (QUEUE, jobs),
    )
    staged = worklist.populate_worklist(*(frame(spark, *table) for table in tables))
    items_df = staged.items
    pending = values(worklist.filter_pending_items(items_df), "job_id", "file_id")
    expected = [
        row for j in range(150) for row in [row for row in pending if row[0] == j][:4]
    ]
    batch_df = worklist.fetch_batch(
        items_df, worklist.plan_next_staged_batch(staged, 4)
    )
    assert values(batch_df, "job_id", "file_id") == expected


def make_source_with_failures(source, **tables):
    """Write a source where every job selects unreadable files 0 to 9 and readable file 10."""
    files = [*(file(n, "a", "gone") for n in range(10)), file(10, "b")]
    jobs = [*map(job, JOBS)]
    return write_source(
        source, file_catalog=files, search_hits=[make_hit()], job_queue=jobs, **tables
    )


def test_live_repair_writes_shared_failures_once(spark, source, target, handled):
    changes = [
        make_change(1, 1, 0, "readable now"),
        make_change(2, 1, 11, "c", "insert", location="gone"),
    ]
    catalog_df = live.repair_live_catalog(
        spark, make_source_with_failures(source, catalog_changes=changes), target
    )
    assert values(
        catalog_df.dropna(subset="repaired_in"), "filename", "repaired_in"
    ) == [("b.jpg", 1)]
    failures = [(j, n, 5, "unreadable") for j in JOBS for n in (*range(10), 11)]
    assert (
        read_published(spark, target, WORKLIST, "job_id", "file_id", "status", "error")
        == failures
    )
    assert spark.read.parquet(f"{target}/{WORKLIST.name}").count() == len(failures)
    assert max(handled) <= 11


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 4)
    keys_df = spark.range(0, 1000, 10).selectExpr("int(id) AS id")
    candidates, rejected = (
        values(df, "id")
        for df in joins.split_by_bloom_filter(spark.range(1000), keys_df, ["id"])
    )
    assert sorted(candidates + rejected) == list(range(1000))
    assert set(range(0, 1000, 10)) < set(candidates) and len(rejected) > 300


def test_drain_job_queue_fans_out_failures_to_jobs_only_on_write(
    spark, source, target, handled
):
    log_df = batches.drain_job_queue(spark, make_source_with_failures(source), target)
    rounds = [(1, 1, 10, 0, 2), (2, 0, 0, 0, 4)]
    assert values(log_df) == [(1, j, *entry) for j in JOBS for entry in rounds]
    failures = [(j, n, 5, "unreadable") for j in JOBS for n in range(10)]
    assert (
        read_published(spark, target, WORKLIST, "job_id", "file_id", "status", "error")
        == failures
    )
    assert max(handled) <= 11
