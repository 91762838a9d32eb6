"""Tests for data skew where exact duplicates of one row, including its id, dominate a table."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from dotmend.llm import decontamination, jaccard, packing, substrings, vector_search
from dotmend.llm.runtime import Scratch
from dotmend.llm.shards import Shards
from tests.llm.corpora import random_words

PASSAGE = " ".join(random_words(random.Random(0), 30))


@pytest.fixture
def docs(spark):
    """Return 300 copies of document 7 (PASSAGE twice) and a later document containing PASSAGE."""
    duplicates_df = spark.range(0, 300, 1, 20).selectExpr(
        "7L AS doc_id", f"'{PASSAGE} {PASSAGE}' AS text"
    )
    return duplicates_df.union(spark.sql(f"SELECT 9L, 'own {PASSAGE}'"))


def count_row_occurrences(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_duplicate_rows_do_not_skew_shards(spark, docs):
    def count_shard_rows(shard, shard_rows, messages):
        return pa.table({"n": [len(shard_rows)]})

    with Scratch(spark) as scratch:
        sizes = Shards(docs, scratch, 4000).apply(
            spark.range(0).toDF("address"), count_shard_rows, "n long"
        )
        sizes = [row.n for row in sizes.collect()]
    assert sum(sizes) == 301 and max(sizes) < 75


def test_substring_deduplication_is_consistent_across_shards(docs):
    deduplicated_df = substrings.deduplicate_substrings(docs, shard_bytes=20_000)
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == {
        (7, f"{PASSAGE} "): 300,
        (9, "own "): 1,
    }


def test_duplicates_are_linked_across_shards_and_deduplicated(docs):
    result_df = jaccard.similarity_join(docs, threshold=0.9)
    assert count_row_occurrences(result_df, "doc_id", "component_id", "n_links") == {
        (7, 7, 299): 300,
        (9, 9, 0): 1,
    }
    assert count_row_occurrences(
        jaccard.drop_near_duplicates(docs, threshold=0.9), "doc_id"
    ) == {(7,): 1, (9,): 1}


def test_contamination_is_counted_once_per_duplicate_row(spark, docs):
    items = [(1, " ".join(PASSAGE.split()[:10])), (2, PASSAGE.split()[20])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result_df = decontamination.measure_contamination(docs, benchmark)
    assert count_row_occurrences(result_df, "doc_id", "n_words", "n_hit") == {
        (7, 60, 22): 300,
        (9, 31, 11): 1,
    }
    match_counts = count_row_occurrences(
        decontamination.find_matches(docs, benchmark), "doc_id", "item_id", "start"
    )
    duplicate_matches = [(7, 1, 0), (7, 2, 20), (7, 1, 30), (7, 2, 50)]
    assert match_counts == dict.fromkeys(duplicate_matches, 300) | {
        (9, 1, 1): 1,
        (9, 2, 21): 1,
    }


def test_top_k_returns_duplicate_vectors_across_blocks(spark):
    duplicates_df = spark.range(0, 40, 1, 20).selectExpr(
        "7 AS vec_id", "array(1, 2) AS vector"
    )
    candidates_df = duplicates_df.union(spark.sql("SELECT 9, array(2, 2)"))
    query_df = spark.sql("SELECT 0 AS vec_id, array(1, 1) AS vector")
    result_df = vector_search.top_k(query_df, candidates_df, k=30, block_components=8)
    assert count_row_occurrences(result_df, "vec_id", "score") == {
        (9, 4): 1,
        (7, 3): 29,
    }


def test_duplicate_pieces_are_packed_at_distinct_positions(spark):
    packed_df = packing.pack(
        spark.range(0, 300, 1, 20).selectExpr("7 AS doc_id", "5 AS length"), 10
    )
    position_counts = count_row_occurrences(packed_df, "sequence_id", "offset")
    assert position_counts == {
        (sequence_id, offset): 1 for sequence_id in range(150) for offset in (0, 5)
    }
