"""Pack document chunks into as few training sequences as possible.

Only the histogram of chunk lengths is collected to the driver. The resulting packing plan assigns a
slot to each (length, rank) pair. Chunks are ranked without sending all rows of a length to one task.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotmend.llm.bin_plans import DEFAULT_SIZE_GROUPS, PackingRun, plan_sequences
from dotmend.llm.runtime import Scratch
from dotmend.operators.ordered import OrderedGroups, sum_before

_PLAN_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "side_by_side",
)


def pack(
    chunks: DataFrame, capacity: int, groups: int = DEFAULT_SIZE_GROUPS
) -> DataFrame:
    """Assign each chunk a position in a sequence of at most ``capacity`` tokens. See ``bin_plans``.

    Each row is one chunk, including duplicates. Its ``length`` must be between 1 and ``capacity``,
    as in the output of ``tokenize_and_split``. Chunks of equal length are assigned in row hash
    order, which also mixes the sources. Empty input produces empty output.

    Returns:
        The input rows with ``sequence_id`` (consecutive, starting at 0) and ``offset`` (the chunk's
        token offset within its sequence) added or replaced.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    df = chunks.select(F.col("length").cast("long"), F.struct("*").alias("row"))
    with Scratch(spark) as scratch:
        # Duplicate rows share a hash; the ID is only a tiebreaker so long runs can be range-partitioned.
        sort_keys = {
            "draw": F.xxhash64("row"),
            "number": F.monotonically_increasing_id(),
        }
        df = scratch.store(df.withColumns(sort_keys))
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        histogram = dict(df.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length between 1 and {capacity}"
            )
        ordered = OrderedGroups.of(df, ["length"], list(sort_keys))
    ranked_df = ordered.scan(rank=sum_before(F.lit(1))).rows

    plan_df = spark.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity, groups))
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked_df.join(F.broadcast(plan_df), join_condition).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV side_by_side AS sequence_id",
        "first_offset + (rank - first_rank) % side_by_side * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into complete sequences.

    Returns:
        One row per sequence with ``sequence_id``, ``ids``, and its chunks' ``doc_ids`` and
        ``offsets`` in order, for building attention masks. A sequence has at most as many chunks
        as tokens.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(runs: list[PackingRun]) -> pa.Table:
    """Build one row per run and chunk length. Table size depends only on capacity and size groups."""
    slots, next_rank, sequence_id = [], {}, 0
    for run in runs:
        offset = 0
        for length, n in sorted(run.lengths.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + n * run.count
            slots.append(
                dict(
                    zip(
                        _PLAN_COLUMNS,
                        (length, first_rank, next_rank[length], sequence_id, offset, n),
                    )
                )
            )
            offset += n * length
        sequence_id += run.count
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_PLAN_COLUMNS, pa.int64()))
    )
