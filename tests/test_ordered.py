"""The large-group operators match plain Python when groups span many partitions."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from dotmend.operators import ordered
from dotmend.operators.ordered import (
    OrderedGroups,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from tests.support import settings, values

RNG = random.Random(5)
ROWS = [
    (
        RNG.choice([0, 0, 0, 1, RNG.randrange(40)]),
        position,
        RNG.choice([None, *range(-3, 9)]),
    )
    for position in RNG.sample(range(-(2**61), 2**61), 600)
]
GROUPS = {key: sorted(row for row in ROWS if row[0] == key) for key, _, _ in ROWS}


@pytest.fixture
def rows(spark):
    many_partitions_config = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_config):
        yield spark.createDataFrame(ROWS, "key int, position long, value int")


def test_skewed_group_is_spread_evenly_across_partitions(rows):
    partition_counts = (
        OrderedGroups.of(rows, ["key"], ["position"]).rows.groupBy("_slice").count()
    )
    assert max(values(partition_counts, "count")) < len(GROUPS[0]) / 3


def test_running_aggregates(rows):
    value = F.col("value")
    scanned = OrderedGroups.of(rows, ["key"], ["position"]).scan(
        a=sum_before(value), b=sum_after(value), c=max_before(value), d=min_after(value)
    )
    expected = []
    for key, group in sorted(GROUPS.items()):
        for index, (_, position, _) in enumerate(group):
            preceding = [v for _, _, v in group[:index] if v is not None]
            following = [v for _, _, v in group[index + 1 :] if v is not None]
            extremes = max(preceding, default=None), min(following, default=None)
            expected.append((key, position, sum(preceding), sum(following), *extremes))
    assert values(scanned.rows, "key", "position", "a", "b", "c", "d") == expected


def test_scan_propagates_across_partitions_emptied_by_filter(rows):
    endpoints = [GROUPS[0][0][1], GROUPS[0][-1][1]]
    filtered = OrderedGroups.of(rows, ["key"], ["position"]).where(
        F.col("position").isin(endpoints)
    )
    scanned = filtered.scan(previous=max_before(F.col("position")))
    assert values(scanned.rows, "position", "previous") == [
        (endpoints[0], None),
        (endpoints[1], endpoints[0]),
    ]


@pytest.mark.parametrize("merge_rows", [10, 1_000_000])
def test_top_per_group(rows, monkeypatch, merge_rows):
    monkeypatch.setattr(ordered, "MERGE_ROWS", merge_rows)
    top = ordered.top_per_group(rows, ["key"], ["position"], 5, "place")
    expected = [
        (*row, rank) for g in GROUPS.values() for rank, row in enumerate(g[:5], 1)
    ]
    assert values(top) == sorted(expected)


def test_exact_median(rows):
    values_by_key = {
        key: [v for _, _, v in group if v is not None] for key, group in GROUPS.items()
    }
    expected = [
        (key, statistics.median(group)) for key, group in values_by_key.items() if group
    ]
    assert values(ordered.exact_median(rows, ["key"], "value", "median")) == sorted(
        expected
    )
