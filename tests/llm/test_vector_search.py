import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dotmend.llm.vector_search import quantize, segment_statistics, top_k
from tests.llm.corpora import sorted_tuples, with_clashing_columns


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("width, spread", [(1, 3), (7, 2), (64, 300)])
def test_top_k_matches_brute_force_across_many_blocks(spark, width, spread):
    rng = np.random.default_rng(width)
    samples = rng.integers(-spread, spread, (900, width)) + rng.integers(
        -spread, spread, (900, 1)
    )
    samples[::3], samples[20], samples[40] = samples[0], 0, 5
    rows = list(enumerate(samples.tolist()))
    candidates = [*rows, rows[3], (901, [9]), (902, [])]
    invalid_rows = [(None, [9] * width), (903, None), (904, [None] * width)]
    candidates_df = with_clashing_columns(vectors(spark, candidates + invalid_rows))
    queries_df = vectors(spark, rows[::20] * 2 + invalid_rows)
    actual = top_k(queries_df, candidates_df, 10, block_components=width * 40).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force(rows[::20], candidates, 10)
    )
    top_three = top_k(queries_df, candidates_df, 3).collect()
    assert sorted_tuples(top_three) == sorted_tuples(
        row for row in actual if row.rank <= 3
    )


def test_large_scores_are_exact_or_saturate(spark):
    large = 2**30 + 1
    df = vectors(
        spark, [(0, [large, 1]), (1, [large, 2]), (2, [large, 3]), (3, [2**62, 0])]
    )
    assert sorted(map(tuple, top_k(df.where("vec_id = 0"), df).collect())) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, large * large + 3),
        (0, 3, 1, large * large + 2),
    ]


def test_distance_lower_bounds_tighten_from_coarse_to_fine():
    points = np.random.default_rng(0).normal(size=(50, 64)).cumsum(axis=1)
    levels = [*segment_statistics(points), points]
    distances = [np.linalg.norm(level[:, None] - level, axis=2) for level in levels]
    assert [level.shape[1] for level in levels] == [2, 8, 32, 64]
    for coarser, finer in zip(distances, distances[1:]):
        assert np.all(coarser <= finer + 1e-9) and coarser.sum() < finer.sum()


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    inputs = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame([(v,) for v in inputs], "v array<float>")
    actual = [row[0] for row in df.select(quantize(F.col("v"), 1024)).collect()]
    assert actual == [[512, -1], [], None, None, None, None]


def test_top_k_is_empty_without_queries_or_other_candidates(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(1, [1, 2, 3])])
    assert [
        top_k(*pair).count()
        for pair in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
