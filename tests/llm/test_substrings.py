import math
import random

import pyarrow as pa
import pytest

from dotmend.llm import substrings
from dotmend.llm.substrings import deduplicate_substrings
from dotmend.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    split,
    sorted_tuples,
    with_clashing_columns,
)


def brute_force(rows, window):
    def iter_windows(doc_id, text):
        words = split(text)
        sort_key = math.inf if doc_id is None else doc_id
        for start in range(len(words) - window + 1):
            yield tuple(words[start : start + window]), (sort_key, start)

    first_seen = {}
    for row in rows:
        for passage, position in iter_windows(*row):
            first_seen[passage] = min(first_seen.get(passage, position), position)
    for doc_id, text in rows:
        duplicate_starts = [
            position[1]
            for passage, position in iter_windows(doc_id, text)
            if position > first_seen[passage]
        ]
        removed_indices = {
            start + i for start in duplicate_starts for i in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(split(text)) if i not in removed_indices
        ]
        yield doc_id, len(split(text)), sorted(removed_indices), remaining_words


def collect_results(df):
    for row in df.collect():
        removed_indices = [
            span.start + i for span in row.removed for i in range(span.length)
        ]
        assert row.n_removed == len(removed_indices)
        yield row.doc_id, row.n_words, removed_indices, split(row.text)


@pytest.mark.parametrize("window", [2, 5, 20])
def test_deduplication_matches_brute_force_across_many_shards(spark, window):
    rng = random.Random(window)
    source_words = random_words(rng, 1500)
    texts = [
        apply_random_edits(rng, source_words, rng.randrange(20)) for _ in range(10)
    ]
    for _ in range(150):
        starts = [rng.randrange(300) for _ in range(rng.randrange(4))]
        texts.append(
            [
                word
                for start in starts
                for word in source_words[start : start + rng.randrange(60)]
            ]
        )
    texts += [
        random_words(rng, rng.randrange(80), vocabulary=rng.choice([1, 2]))
        for _ in range(40)
    ]
    texts += [["y" * 300 + suffix] * 25 for suffix in "aab"]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [min(rows[:10]), (None, texts[1]), (rows[3][0], texts[20] + " " + texts[3])]
    result_df = deduplicate_substrings(
        documents(spark, rows), window, shard_bytes=10_000
    )
    assert sorted_tuples(collect_results(result_df)) == sorted_tuples(
        brute_force(rows, window)
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, " a b\tc "),
        (2, "Go:\n\na  b c\nthen\tstop a b c "),
        (3, "A b c"),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result_df = deduplicate_substrings(docs, window=3).orderBy("doc_id")
    assert result_df.columns == [*docs.columns, "n_removed", "removed"]
    assert [(row.text, row.n_words, row.address) for row in result_df.collect()] == [
        (" a b\tc ", 3, "address"),
        ("Go:\n\nthen\tstop ", 9, "address"),
        ("A b c", 3, "address"),
        (None, 0, "address"),
    ]


def test_handles_very_long_texts_and_words(spark):
    long_text = " ".join(random_words(random.Random(0), 250_000))
    long_word_text = " ".join(str(n) * 100_000 for n in range(20))
    result_df = deduplicate_substrings(
        documents(
            spark,
            [
                (1, long_text),
                (2, f"x {long_text}"),
                (3, long_word_text),
                (4, long_word_text),
            ],
        )
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        long_text,
        "x ",
        long_word_text,
        "",
    ]


def test_matches_passages_across_multiple_automata(monkeypatch):
    monkeypatch.setattr(substrings, "AUTOMATON_BYTES", 1)
    passages = pa.table({"passage": [b" a b ", " b é ".encode(), b" c c "]})
    matches = substrings._match_passages(Words(pa.array(["a b é aa b a\nb"])), passages)
    assert [
        (list(passage_indices), list(ends)) for passage_indices, ends in matches
    ] == [
        ([0, 0], [2, 7]),
        ([1], [3]),
        ([], []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
