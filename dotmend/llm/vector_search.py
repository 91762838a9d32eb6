"""Exact top-k inner product search, pruned using per-segment means and standard deviations.

If two vectors are split into the same segments of length ``l``, their squared distance is at least
the sum over segments of ``l * ((mean - mean')**2 + (std - std')**2)``, and the bound tightens as
segments get shorter (Hwang, Han and Ahn, 2012). Since the norms are known, this gives an upper
bound on the inner product. Bounds are checked from coarse to fine resolution, and a pair is scored
only if none falls below its query's current k-th best score.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one
pair of blocks. Nothing is broadcast, and a task returns at most k rows per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.llm.arrays import run_start_mask, concat_ranges, find_runs
from dotmend.llm.identity import salted_hash
from dotmend.llm.runtime import ship_library
from dotmend.operators.ordered import top_per_group

# Upper limit on the average number of vector components in a query or candidate block.
BLOCK_COMPONENTS = 1 << 20

# Factor by which the segment count grows from one resolution to the next.
REFINEMENT_FACTOR = 4

_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 256, 2048
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` elementwise, or return null on any null or non-finite input."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with a
    null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. Candidates with the query's own id are excluded, and ties go to the
    smaller id. Candidates are not deduplicated, whereas queries that share an id get one ranking
    of the best scores across their distinct vectors. Empty input yields an empty result.

    Returns:
        ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.
    """
    spark = queries.sparkSession
    ship_library(spark)
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = _count_blocks(queries, block_components)
    n_candidate_blocks = _count_blocks(candidates, block_components)
    n_candidate_blocks = max(
        n_candidate_blocks, spark.sparkContext.defaultParallelism // n_query_blocks
    )

    def group_by_block_pair(
        rows: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ):
        block_id = F.pmod(salted_hash("vec_id", "vector"), F.lit(n_blocks)).cast("int")
        bucketed = rows.withColumn(block_col, block_id)
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        return replicated.groupBy("across", "down")

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_blocks(query_table, candidate_table, k)

    local_top_k = (
        group_by_block_pair(
            queries, "across", n_query_blocks, "down", n_candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "down", n_candidate_blocks, "across", n_query_blocks
            )
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    global_top_k = top_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return global_top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _count_blocks(rows: DataFrame, block_components: int) -> int:
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(count * max(width or 0, 1) / block_components))


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute each vector's segment means and standard deviations per resolution, coarse to fine.

    Values are scaled by the square root of the segment length, so the distance between two
    summaries is a lower bound on the true distance and their inner product an upper bound on the
    score.
    """
    width = vectors.shape[1]
    resolutions = []
    n_segments = 1
    while 2 * n_segments < width:
        starts = np.arange(n_segments) * width // n_segments
        lengths = np.diff(starts, append=width)
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        sum_squares = np.add.reduceat(
            (vectors - means.repeat(lengths, axis=1)) ** 2, starts, axis=1
        )
        resolutions.append(np.hstack([means * np.sqrt(lengths), np.sqrt(sum_squares)]))
        n_segments *= REFINEMENT_FACTOR
    return resolutions


class _VectorBlock:
    def __init__(self, rows: pa.Table, width: int):
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(rows), width), np.int64)
        self.vectors[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            rows["vector"]
        )
        float_vectors = self.vectors.astype(np.float64)
        self.norms = np.linalg.norm(float_vectors, axis=1)
        self.resolutions = segment_statistics(float_vectors)


def _search_blocks(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.Table:
    combined = pa.concat_tables(
        [query_table, candidate_table], promote_options="default"
    )
    width = pc.max(pc.list_value_length(combined["vector"])).as_py()
    # Sort by id so that a later candidate must strictly exceed the k-th best score to qualify.
    candidate_table = candidate_table.sort_by("vec_id")
    candidate_batches, start = [], 0
    while start < len(candidate_table):
        # Keep the first batches small, since they only establish a pruning threshold.
        batch_size = min(max(start, 4 * k), _CANDIDATES_AT_ONCE)
        candidate_batches.append(
            _VectorBlock(candidate_table.slice(start, batch_size), width)
        )
        start += batch_size

    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_table), _QUERIES_AT_ONCE):
        queries = _VectorBlock(query_table.slice(start, _QUERIES_AT_ONCE), width)
        best = results[0]
        kth_scores = np.full(len(queries.ids), -np.inf)
        for candidates in candidate_batches:
            best = np.hstack([best, _prune_and_score(queries, candidates, kth_scores)])
            best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
            ranks = concat_ranges(0, find_runs(run_start_mask(best[0]))[1])
            kth_scores[best[0, ranks == k - 1]] = best[2, ranks == k - 1]
            best = best[:, ranks < k]
        results.append(np.vstack([queries.ids[best[0]], best[1:]]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _prune_and_score(
    queries: _VectorBlock, candidates: _VectorBlock, kth_scores: np.ndarray
) -> np.ndarray:
    """Return the query index, candidate id and exact score of each pair that may make the top k."""
    score_bounds = queries.norms * candidates.norms.max()
    # Bounds are computed in floating point, so use a tolerance well above the rounding error.
    thresholds = kth_scores - 1e-9 * score_bounds
    query_idx = np.arange(len(queries.ids))
    candidate_idx = np.arange(len(candidates.ids))
    active_pairs = queries.ids[:, None] != candidates.ids
    for query_stats, candidate_stats in zip(
        queries.resolutions, candidates.resolutions
    ):
        active_pairs &= (
            query_stats[query_idx] @ candidate_stats[candidate_idx].T
            >= thresholds[query_idx, None]
        )
        active_queries = active_pairs.any(axis=1)
        active_candidates = active_pairs.any(axis=0)
        query_idx = query_idx[active_queries]
        candidate_idx = candidate_idx[active_candidates]
        active_pairs = active_pairs[active_queries][:, active_candidates]

    # float64 is exact for integers up to 2**53; fall back to Python ints for larger scores.
    dtype = np.float64 if score_bounds.max() < 2**52 else object
    products = (
        queries.vectors[query_idx].astype(dtype)
        @ candidates.vectors[candidate_idx].astype(dtype).T
    )
    products = products.clip(_INT64_INFO.min, _INT64_INFO.max)
    row_idx, col_idx = np.nonzero(
        active_pairs & (products >= thresholds[query_idx, None])
    )
    scores = products[row_idx, col_idx].astype(np.int64)
    return np.vstack(
        [query_idx[row_idx], candidates.ids[candidate_idx[col_idx]], scores]
    )
