"""Join strategies for skewed keys and inputs of very different sizes.

A placeholder location, a huge document, a broad search or a long job can each account for a large
share of a table's rows. Joins on a file or worklist item primary key are not skewed.

A repair may affect a thousand files or a third of the catalog, and Spark cannot tell which until
it has shuffled both sides. When joining to a large table, the other side is therefore measured if
that needs only a scan, and broadcast if it is within a fixed limit. Sizes affect no other decision.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.session import get_shuffle_partitions

# Below this estimated size, shuffling a table is cheaper than trying to avoid the shuffle.
LARGE_TABLE_BYTES = 512 << 20

# ``prefiltered_lookup_join`` measures its left side only above this estimated right-to-left ratio.
MIN_SIZE_RATIO = 10

# Memory limit for a broadcast, and the approximate overhead per row.
MAX_BROADCAST_BYTES = 128 << 20
_ROW_OVERHEAD_BYTES = 56

# Target number of left rows per tile (salt bucket) of a key in ``tiled_join``.
TILE_ROWS = 32

# Up to this many matches per row, skew is still detectable from a join's input size.
MAX_UNTILED_MATCHES = 128

# Size of the ``split_by_bloom_filter`` filter in 64-bit words; enough for about ten million keys.
SIEVE_WORDS = 1 << 20

# ``split_skew_join`` treats a key as hot if its fan-out adds at least this many rows.
MIN_BULK_ROWS = 100_000

# Target number of output rows per tile in ``split_skew_join``.
BULK_TILE_ROWS = 500_000

_HASH, _SIZE = "_key_hash", "_key_size"

# Logical plan nodes that pass scanned rows through without a shuffle.
_SCAN_NODE_TYPES = ("Project", "Filter", "Union")


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next
    operator does not reuse the join's partitioning. A ``distinct`` or ``groupBy`` on the same key,
    before or after, silently prevents this. Adding the key's hash as a join key gives the join its
    own partitioning. It also speeds up the sorts, which compare eight-byte prefixes: our keys (a
    workspace id, a server name) mostly share a prefix, whereas their hashes do not.

    A side that is small enough is still broadcast.
    """
    hash_sql = f"{_key_hash(rows, table, on)} AS {_HASH}"
    joined = rows.selectExpr("*", hash_sql).join(
        table.selectExpr("*", hash_sql), [_HASH, *on], how
    )
    lookup_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [c for c in table.columns if c not in on]
    )
    return joined.selectExpr(*(f"`{name}`" for name in [*rows.columns, *lookup_cols]))


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> str:
    """Build SQL that hashes join keys consistently even if types differ (e.g. int and bigint)."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if all(left_types.get(name) == right_types.get(name) for name in on):
        return f"xxhash64({', '.join(on)})"
    common_types = left.select(*on).union(right.select(*on)).dtypes
    return f"xxhash64({', '.join(f'CAST({name} AS {dtype})' for name, dtype in common_types)})"


def semi_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key appears at least once in ``table``."""
    return lookup_join(
        rows, _distinct_join_keys(table, on, beside=rows), on, "left_semi"
    )


def anti_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or absent from ``table``."""
    return lookup_join(
        rows, _distinct_join_keys(table, on, beside=rows), on, "left_anti"
    )


def flag_matching(
    rows: DataFrame, table: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's join key appears in ``table``."""
    keys = _distinct_join_keys(table, on, beside=rows).withColumn(flag_col, F.lit(True))
    return lookup_join(rows, keys, on).withColumn(flag_col, F.col(flag_col).isNotNull())


def _distinct_join_keys(
    table: DataFrame, on: Sequence[str], beside: DataFrame
) -> DataFrame:
    keys = table.select(*on)
    # Measure before deduplicating to get an upper bound on the size without a shuffle.
    return (
        F.broadcast(keys.distinct())
        if _should_broadcast(keys, beside)
        else keys.distinct()
    )


def prefiltered_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join``, avoiding a full shuffle of a large table if ``rows`` is small."""
    table_bytes = _estimate_size_bytes(table)
    # Measuring recomputes ``rows``, which only pays off if it is much smaller than the table.
    if (
        table_bytes > LARGE_TABLE_BYTES
        and _estimate_size_bytes(rows) * MIN_SIZE_RATIO < table_bytes
    ):
        table = prefilter_by_keys(table, rows, on)
    return lookup_join(rows, table, on)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most unmatched rows from a large table at scan time, using a broadcast semi join.

    Only key hashes are broadcast. If even those are too large, the table is returned unchanged.
    """
    key_hash = F.expr(_key_hash(table, rows, on))
    lookup_hashes = rows.select(key_hash.alias(_HASH))
    if _should_broadcast(lookup_hashes, beside=table):
        return table.join(
            F.broadcast(lookup_hashes), key_hash == F.col(_HASH), "left_semi"
        )
    return table


def split_by_bloom_filter(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table at scan time into possible matches for ``rows`` and definite non-matches.

    The keys of ``rows`` are broadcast as a Bloom filter of bounded size. The false positive rate
    grows with the number of keys, but there are no false negatives.
    """
    hash_sql = _key_hash(table, rows, on)
    word_idx = F.expr(f"pmod({hash_sql} >> 18, {SIEVE_WORDS})")
    bits = F.expr(
        " | ".join(f"shiftleft(1L, int(({hash_sql} >> {n}) & 63))" for n in (0, 6, 12))
    )
    bloom_filter = rows.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bits).alias("_mask")
    )
    joined = table.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    might_match = F.col("_mask").bitwiseAND(bits).eqNullSafe(bits)
    return joined.where(might_match).drop("_word", "_mask"), joined.where(
        ~might_match
    ).drop("_word", "_mask")


def broadcast_if_small(rows: DataFrame, beside: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` measures within the limit and ``beside`` is large."""
    return F.broadcast(rows) if _should_broadcast(rows, beside) else rows


def broadcast_or_shuffle(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``rows`` fits, and a sort-merge join otherwise.

    Use when joining to an exploded DataFrame, which Spark underestimates and might broadcast.
    """
    return F.broadcast(rows) if _fits_broadcast(rows) else rows.hint("merge")


def _should_broadcast(rows: DataFrame, beside: DataFrame) -> bool:
    other_is_large = _estimate_size_bytes(beside) > LARGE_TABLE_BYTES
    return (
        other_is_large and _is_scan(_get_optimized_plan(rows)) and _fits_broadcast(rows)
    )


def _is_scan(plan) -> bool:
    """Return whether a plan only scans stored rows, optionally with broadcast joins."""
    if plan.nodeName() == "Join":
        return "broadcast" in plan.hint().rightHint().toString() and _is_scan(
            plan.left()
        )
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return not children or (
        plan.nodeName() in _SCAN_NODE_TYPES and all(map(_is_scan, children))
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    variable_width_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns))
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols),
        fixed_bytes,
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _estimate_size_bytes(df: DataFrame) -> int:
    return _get_optimized_plan(df).stats().sizeInBytes()


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def fan_out_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join ``rows`` to ``table``, salting the keys that have a high fan-out.

    The table's keys are counted first, which saves a shuffle of ``rows`` if there are no hot keys.
    """
    key_counts = table.groupBy(*on).agg(F.count("*").alias(_SIZE)).dropna()
    hot_keys = key_counts.where(F.col(_SIZE) > MAX_UNTILED_MATCHES)
    if hot_keys.isEmpty():
        return lookup_join(rows, table, on, "inner")
    sides = [
        lookup_join(side, hot_keys, on).fillna({_SIZE: 1}) for side in (table, rows)
    ]
    return tiled_join(*sides, on, _SIZE).select(*rows.columns, *table.drop(*on).columns)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: str
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, returning every matching pair.

    Such keys have small inputs but large outputs, so AQE does not detect the skew. Each key's left
    rows are hashed into tiles (salt buckets) and its right rows are replicated to every tile. On
    both sides, the column named by ``size`` must hold the key's left row count.
    """
    n_tiles = F.ceil(F.col(size) / TILE_ROWS)
    salted = left.withColumn("_tile", F.pmod(F.xxhash64(*left.columns), n_tiles))
    replicated = right.withColumn("_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    # Force a sort-merge join: a broadcast join would not redistribute a key's tiles across tasks.
    hinted = replicated.drop(size).hint("merge")
    return lookup_join(salted.drop(size), hinted, [*on, "_tile"], "inner").drop("_tile")


@dataclass(frozen=True)
class SplitJoinResult:
    """Join output, split by key fan-out.

    Attributes:
        ordinary: Rows for keys with low fan-out. These are safe to shuffle again.
        bulk: Rows for hot keys, if any. Each task emits them in key order with copies of a row
            adjacent, so they compress very well if written without reordering.
    """

    ordinary: DataFrame
    bulk: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The union of both parts."""
        return (
            self.ordinary if self.bulk is None else self.ordinary.unionByName(self.bulk)
        )


def split_skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    condition: Column,
    columns: Sequence[str],
) -> SplitJoinResult:
    """Run an inner join whose output may be too large to shuffle, as the last step before a write.

    Filters the joined rows by ``condition`` and selects ``columns``. Both inputs are read several
    times, so they should be materialized.
    """
    key_counts = (
        rows.groupBy(*on)
        .agg(F.count("*").alias(_SIZE))
        .join(table.groupBy(*on).count(), on)
    )
    extra_rows = F.col(_SIZE) * (F.col("count") - 1)
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    tiles_per_key = F.least(
        F.ceil(extra_rows / BULK_TILE_ROWS), F.lit(4 * n_partitions)
    ).alias("_tiles")
    hot_keys = key_counts.where(extra_rows >= MIN_BULK_ROWS).select(*on, tiles_per_key)
    n_tiles = hot_keys.agg(F.sum("_tiles")).first()[0]
    non_skewed = lookup_join(table, hot_keys, on, "left_anti") if n_tiles else table
    ordinary = (
        lookup_join(rows, non_skewed, on, "inner").where(condition).select(*columns)
    )
    if not n_tiles:
        return SplitJoinResult(ordinary)

    hot_keys = broadcast_or_shuffle(hot_keys)
    salted, replicated = (
        lookup_join(side, hot_keys, on, "inner") for side in (rows, table)
    )
    salted = salted.withColumn("_tile", F.pmod(F.xxhash64(*rows.columns), "_tiles"))
    replicated = replicated.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    )
    # Set the partition count explicitly, or AQE would coalesce the small input partitions.
    join_keys = [*on, "_tile"]
    n_partitions = min(n_partitions, 4 * n_tiles)
    salted = salted.repartition(n_partitions, *join_keys)
    replicated = replicated.repartition(n_partitions, *join_keys)
    return SplitJoinResult(
        ordinary,
        salted.join(replicated.hint("merge"), join_keys)
        .where(condition)
        .select(*columns),
    )
