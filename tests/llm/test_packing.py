import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dotmend.llm import bin_plans, tokens
from dotmend.llm.packing import assemble_sequences, pack
from dotmend.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    sorted_tuples,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\u00a0\u0085\u2003\u3000\x00\x1cé語😀.1a",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokens.resolve_tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens._CachingEncoder(tokenizer)


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_caching_encoder_matches_tokenizer_ids(tokenizer, encoder, texts):
    ((token_ids, counts),) = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == expected


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, tokenizer_file
):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, rng.randrange(40))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [" a" * 63, " a" * 64, " a" * 127, " ".join(random_words(rng, 150_000))]
    docs = with_clashing_columns(documents(spark, list(enumerate(texts))))
    packed_df = pack(
        tokens.tokenize_and_split(docs, tokenizer_file, end_id=2, capacity=64),
        64,
        groups=8,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        sequence = sequences[row.sequence_id]
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        tokens_by_doc[row.doc_id].extend(
            np.frombuffer(sequence.ids, "<u4")[row.offset :][: row.length]
        )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected
    assert max(len(row.ids) for row in sequences.values()) <= 4 * 64
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(map(len, expected)) / 64 + 20


def test_packs_null_and_duplicate_rows(spark, tokenizer_file):
    docs = documents(spark, [(None, "a b"), (None, None)] + [(1, "a b c")] * 6)
    packed_rows = pack(
        tokens.tokenize_and_split(docs, tokenizer_file, 2, 8), 8
    ).collect()
    length_counts = Counter((row.doc_id, row.length) for row in packed_rows)
    assert length_counts == {(None, 3): 1, (None, 1): 1, (1, 4): 6}
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 8
    assert len({row.sequence_id for row in packed_rows}) == 4


def test_pack_preserves_extra_columns(spark):
    pieces = spark.createDataFrame(
        [(3, "r", "d", "o")], ["length", "rank", "draw", "offset"]
    )
    assert sorted_tuples(pack(pieces, 8).collect()) == [(3, "r", "d", 0, 0)]


def test_handles_empty_input_and_rejects_invalid_input(spark, tokenizer_file):
    assert (
        pack(
            tokens.tokenize_and_split(documents(spark, []), tokenizer_file, 2, 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(0,), (9,), (None,), (8,)], "length int"), 8)
    with pytest.raises(ValueError, match="byte-level"):
        tokens.tokenize_and_split(
            documents(spark, []),
            tokens.resolve_tokenizer_path("word_bpe_49k.json"),
            2,
            8,
        )


def count_sequences(histogram, capacity, **options):
    runs = bin_plans.plan_sequences(histogram, capacity, **options)
    packed_counts = Counter()
    for run in runs:
        assert run.count > 0 and 0 < sum(run.lengths.elements()) <= capacity
        packed_counts.update(
            {length: n * run.count for length, n in run.lengths.items()}
        )
    assert packed_counts == histogram
    return sum(run.count for run in runs)


@settings(max_examples=150)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 10**11)), st.integers(1, 40))
def test_plan_packs_all_pieces_of_any_histogram(histogram, groups):
    count_sequences(histogram, 100, groups=groups)


def test_plan_beats_best_fit_decreasing_on_adversarial_input():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_sequences(histogram, 1000, groups=5, small_share=1 / 16) == 900
    assert (
        sum(run.count for run in bin_plans.pack_best_fit([], histogram, 1000)) == 1100
    )


def test_plan_is_near_optimal_for_billions_of_pieces():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 1024 + 1
    histogram = {
        length: count * 100_003 for length, count in Counter(lengths.tolist()).items()
    }
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / 1024
    )
    assert count_sequences(histogram, 1024) <= 1.003 * lower_bound


def test_groups_have_equal_cardinality_and_round_up():
    groups = bin_plans.group_linearly({90: 1, 80: 3, 70: 2}, groups=3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [[90, 1], [80, 1]],
        80: [[80, 2]],
        70: [[70, 2]],
    }
