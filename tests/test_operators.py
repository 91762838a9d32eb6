import pytest
from pyspark.sql import functions as F

from dotmend.operators import joins, keyed, selection, worklist
from dotmend.reports.jobs import count_rows
from dotmend.schema import WORKLIST
from tests.support import frame, item, values


@pytest.fixture
def table(spark):
    return spark.createDataFrame([(1, 0), (2, 4), (3, None)], "id int, status int")


def test_null_condition_neither_updates_nor_deletes(table):
    is_done = F.col("status") == 4
    swapped = keyed.update_where(
        table, {"id": F.col("status"), "status": F.col("id")}, is_done
    )
    assert values(swapped) == [(1, 0), (3, None), (4, 2)]
    assert values(keyed.delete_where(table, is_done), "id") == [1, 3]


def test_include_and_exclude_filters_both_drop_null_status(table):
    assert values(selection.filter_status(table, include=[4]), "id") == [2]
    assert values(selection.filter_status(table, exclude=[4]), "id") == [1]


def test_insert_if_absent_inserts_first_row_per_new_key(spark, table):
    incoming_df = spark.createDataFrame(
        [(2, 9, 0), (5, 7, 2), (5, None, 1)], "id int, status int, at int"
    )
    result = keyed.insert_if_absent(table, incoming_df, ["id"], ["at"])
    assert values(result) == [(1, 0), (2, 4), (3, None), (5, None)]
    assert values(
        keyed.insert_if_absent(result, incoming_df, ["id"], ["at"])
    ) == values(result)


def test_upsert(spark, table):
    changes = [(1, None, False), (2, 0, True), (8, 0, True), (9, 1, None)]
    changes_df = spark.createDataFrame(
        changes, f"id int, status int, {keyed.DELETE_FLAG} boolean"
    )
    assert values(keyed.upsert(table, changes_df, ["id"])) == [
        (1, None),
        (3, None),
        (9, 1),
    ]


def test_upsert_preserves_columns_missing_from_changes(spark, table):
    target_df = table.withColumn("note", F.col("id") * 10)
    changes_df = spark.createDataFrame([(1, 7), (9, 7)], "id int, status int")
    assert values(keyed.upsert(target_df, changes_df, ["id"]))[::3] == [
        (1, 7, 10),
        (9, 7, None),
    ]


@pytest.mark.parametrize("how", ["left_semi", "left_anti", "left", "inner"])
def test_lookup_join_matches_plain_join_on_mixed_int_and_long_keys(spark, table, how):
    long_key_df = spark.createDataFrame(
        [(2, "b"), (2**40, "c"), (None, "d")], "id long, name string"
    )
    for left, right in (table, long_key_df), (long_key_df, table):
        assert values(joins.lookup_join(left, right, ["id"], how)) == values(
            left.join(right, "id", how)
        )


def test_prefilter_keeps_all_matches_on_mixed_int_and_long_keys(
    spark, table, monkeypatch
):
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)
    assert values(joins.prefilter_by_keys(spark.range(9), table, ["id"]), "id") == [
        1,
        2,
        3,
    ]


def test_ungrouped_count_of_empty_table_is_zero(table):
    assert values(count_rows(table.limit(0)), "n_rows") == [0]


def test_existence_joins_ignore_duplicates_and_null_keys(table):
    duplicated = table.union(table)
    assert values(joins.semi_join(table, duplicated, ["status"]), "id") == [1, 2]
    assert values(joins.anti_join(table, duplicated, ["status"]), "id") == [3]
    flagged = joins.flag_matching(table, duplicated, ["status"], "found")
    assert values(flagged) == [(1, 0, True), (2, 4, True), (3, None, False)]


def test_broadcasts_only_against_large_tables_and_within_size_limit(spark, monkeypatch):
    table = spark.range(100)
    few_keys = spark.range(3)
    many_keys = spark.range(50)
    wide_df = few_keys.withColumn("text", F.lit("x" * 1000))
    assert joins.prefilter_by_keys(table, few_keys, ["id"]) is table

    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert values(joins.prefilter_by_keys(table, wide_df, ["id"]), "id") == [0, 1, 2]
    assert joins.prefilter_by_keys(table, many_keys, ["id"]) is table
    assert joins.broadcast_if_small(few_keys, beside=table) is not few_keys
    assert joins.broadcast_if_small(wide_df, beside=table) is wide_df
    aggregated_df = few_keys.groupBy("id").count()
    assert joins.broadcast_if_small(aggregated_df, beside=table) is aggregated_df


def test_tiled_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    left = spark.range(11).selectExpr(
        "id < 10 AS key", "id", "IF(id < 10, 10, 1) AS size"
    )
    right = left.withColumnRenamed("id", "other")
    pairs = joins.tiled_join(left, right, ["key"], "size")
    assert values(pairs, "id", "other") == [
        *(divmod(n, 10) for n in range(100)),
        (10, 10),
    ]


def test_next_batch_selects_lowest_pending_ids_per_job(spark):
    rows = [
        item(9, "a"),
        item(2, "a"),
        item(5, "a"),
        item(1, "a", 3),
        item(7, "a", job_id=2),
    ]
    items = frame(spark, WORKLIST, rows)
    keys = worklist.plan_next_batch(items, 2)
    assert values(worklist.fetch_batch(items, keys), "file_id") == [2, 5, 7]
    marked = worklist.mark_batch(items, keys)
    assert values(marked, "file_id", "status") == [
        (1, 3),
        (2, 1),
        (5, 1),
        (7, 1),
        (9, 0),
    ]
