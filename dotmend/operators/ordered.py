"""Skew-resistant ranking, running aggregates and neighbouring-value lookups within groups.

``Window.partitionBy(job)`` sorts each job in a single task, and one job, workspace or file may
account for a third of a table. These operators return the same results without that bottleneck.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dotmend.session import get_shuffle_partitions
from dotmend.sources.scratch import materialize

# Approximate limit on the rows per group that a single task merges in ``top_per_group``.
MERGE_ROWS = 1_000_000

_SALT, _SLICE = "_salt", "_slice"


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    place: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based rank in the column named by ``place``.

    Each group is salted across all tasks, and each salt bucket keeps its top ``n`` rows. The
    partial results are merged in as many stages as needed to keep every task within ``MERGE_ROWS``.
    """
    if n < 1:
        raise ValueError(f"the number of rows to take must be positive, not {n}")

    def take_top_n(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return df.withColumn(place, row_number).where(F.col(place) <= n)

    num_buckets = get_shuffle_partitions(rows.sparkSession)
    while num_buckets > 1:
        salted = rows.withColumn(
            _SALT, F.pmod(F.xxhash64(*rows.columns), F.lit(num_buckets))
        )
        rows = take_top_n(salted, [*keys, _SALT]).drop(_SALT, place)
        num_buckets //= max(2, MERGE_ROWS // n)
    return take_top_n(rows, keys)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def frame(self, partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # Spark updates a growing frame incrementally but recomputes a shrinking one for every row.
        order = [F.desc(name) if self.after else F.asc(name) for name in order_by]
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Sum over preceding rows, defaulting to 0. For a boolean column, count the true values."""
    return RunningAggregate(value.cast("long"), F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Sum over following rows, defaulting to 0."""
    return replace(sum_before(value), after=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum non-null value over preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum non-null value over following rows."""
    return RunningAggregate(value, F.min, F.least, after=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, range-partitioned so that each partition fits in one task.

    Partitioning on the group keys and sort columns balances partitions regardless of skew: small
    groups share a partition and hot ones span many. A running aggregate is a window within each
    partition, combined with the carry-over from the group's other partitions. Only the first and
    last group of a partition can cross its boundaries, so at most two carry-over rows per
    partition are broadcast.
    """

    rows: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition the rows. Keys must be non-null and ``order_by`` unique within a group."""
        partitioned = rows.repartitionByRange(*keys, *order_by)
        with_partition_id = partitioned.withColumn(_SLICE, F.spark_partition_id())
        # Range boundaries are sampled, so materialize to keep them stable across both passes.
        return cls(materialize(with_partition_id), keys, order_by)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows without repartitioning."""
        return replace(self, rows=self.rows.where(condition))

    def scan(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add a column for each running aggregate."""
        partition_keys = [*self.keys, _SLICE]
        totals = []
        carry_exprs = {}
        local_exprs = {}
        combined_exprs = {}
        for name, agg in aggregates.items():
            carry_name = f"_carried_{name}"
            totals.append(agg.fold(agg.value).alias(carry_name))
            carry_exprs[carry_name] = agg.fold(F.col(carry_name)).over(
                agg.frame(self.keys, [_SLICE])
            )
            local_exprs[name] = agg.fold(agg.value).over(
                agg.frame(partition_keys, self.order_by)
            )
            combined_exprs[name] = agg.combine(F.col(name), F.col(carry_name))
        carry_over = (
            self.rows.groupBy(*partition_keys)
            .agg(*totals)
            .withColumns(carry_exprs)
            .where(reduce(or_, (F.col(name).isNotNull() for name in carry_exprs)))
        )
        rows = self.rows.withColumns(local_exprs).join(
            F.broadcast(carry_over), partition_keys, "left"
        )
        return replace(self, rows=rows.withColumns(combined_exprs).drop(*carry_exprs))


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values.

    For an even count, the two middle values are averaged. This avoids Spark's built-in ``median``,
    which holds all of a group's distinct values in the memory of one task.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).count()
    n = F.col("count")
    below = F.col("below")
    above = F.col("above")
    cumulative = OrderedGroups.of(counts, keys, [value]).scan(
        below=sum_before(n), above=sum_after(n)
    )
    middle = cumulative.rows.where(F.abs(below - above) <= n)
    return middle.groupBy(*keys).agg(F.avg(value).alias(output_column))
