"""``INSERT``, ``UPDATE``, ``DELETE`` and ``MERGE`` as DataFrame transformations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.rows import is_not_true
from dotmend.operators.joins import broadcast_if_small, prefiltered_lookup_join

# Optional boolean column in the ``upsert`` input that marks a key for deletion.
DELETE_FLAG = "_removed"


def update_where(
    table: DataFrame, values: Mapping[str, object], condition: Column
) -> DataFrame:
    """Update columns where the condition is true. All expressions use the pre-update values."""
    return table.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return table.where(is_not_true(condition))


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the earliest row according to ``order_by``."""
    return _deduplicate_by_key(F.min_by, rows, keys, order_by)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to ``order_by``."""
    return _deduplicate_by_key(F.max_by, rows, keys, order_by)


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    # Unlike a window, an aggregate reduces a hot key to one row per task before the shuffle.
    # It sorts by the keys, so reverse them: leading with the highest-cardinality key is faster.
    deduplicated = rows.groupBy(*reversed(keys)).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(rows.columns)


def get_rows_to_insert(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key missing from the table, using the table's columns."""
    earliest = earliest_per_key(rows, keys, order_by)
    return earliest.join(table.select(*keys), list(keys), "left_anti").select(
        table.columns
    )


def insert_if_absent(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Insert the earliest row for each new key. This operation is idempotent."""
    return table.unionByName(get_rows_to_insert(table, rows, keys, order_by))


def upsert(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert or update rows by key, and delete the keys marked with ``DELETE_FLAG``.

    Each key must have at most one unflagged row, which takes precedence over any deletes.
    Columns missing from ``changes`` keep their values on update and are null on insert.
    """
    changed_keys = broadcast_if_small(changes.select(*keys), beside=table)
    unchanged = table.join(changed_keys, list(keys), "left_anti")
    if DELETE_FLAG in changes.columns:
        changes = delete_where(changes, F.col(DELETE_FLAG)).drop(DELETE_FLAG)
    if missing_columns := [
        name for name in table.columns if name not in changes.columns
    ]:
        changes = prefiltered_lookup_join(
            changes, table.select(*keys, *missing_columns), keys
        )
    return unchanged.unionByName(changes, allowMissingColumns=True)
