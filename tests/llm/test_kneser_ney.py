import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles

from dotmend.llm import kneser_ney
from dotmend.llm.hash_arrays import PartitionedHashTable
from dotmend.llm.runtime import Scratch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    random_words,
    split,
    with_clashing_columns,
)
from tests.support import sum_plan_metric, settings

BEGIN, END = 0, 1


class ReferenceModel:
    """Dictionary-based reference implementation of the modified Kneser-Ney model."""

    def __init__(self, texts, order):
        self.order, raw_counts = order, Counter()
        for tokens in map(self.tokens, texts):
            for end in range(2, len(tokens) + 1):
                raw_counts.update(
                    tokens[start:end] for start in range(max(end - order, 0), end)
                )
        self.words = {
            ngram[0]: count for ngram, count in raw_counts.items() if len(ngram) == 1
        }
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.after = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            adjusted = (
                count
                if len(ngram) == order or ngram[0] == BEGIN
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = adjusted
            counts_of_counts[len(ngram), adjusted] += 1
        self.discounts = [
            [
                0,
                *kneser_ney.estimate_discounts(
                    [counts_of_counts[n + 1, k] for k in (1, 2, 3, 4)]
                ),
            ]
            for n in range(order)
        ]

    def tokens(self, text):
        return (BEGIN, *split(lower(text)), END)

    def chance(self, context, word):
        backoff_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.words) + 1)
        )
        counts = self.after.get(context)
        discount = self.discounts[len(context)]
        if not counts:
            return backoff_prob
        ngram_count = counts.get(word, 0)
        backoff_mass = sum(discount[min(count, 3)] for count in counts.values())
        return (
            ngram_count - discount[min(ngram_count, 3)] + backoff_mass * backoff_prob
        ) / sum(counts.values())

    def scores(self, text):
        tokens = self.tokens(text)
        counts = [self.words.get(token, 0) for token in tokens[1:]]
        smoothed_total = sum(self.words.values()) + len(self.words) + 1
        probabilities = [
            self.chance(tokens[max(i + 1 - self.order, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            sum(map(math.log10, probabilities)),
        )


def generate_markov_texts(rng, n_texts):
    """Yield random texts from a first-order Markov chain over words."""
    for _ in range(n_texts):
        word_ids = [0]
        for _ in range(rng.randrange(40)):
            word_ids.append((word_ids[-1] * 7 + int(rng.paretovariate(0.8))) % 300)
        yield " ".join(f"W{word_id}" for word_id in word_ids[1:])


@pytest.mark.parametrize("order, sweeps", [(1, 1), (3, 3), (4, 1)])
def test_scores_match_reference_model(spark, order, sweeps):
    rng = random.Random(order)
    train_texts = [*generate_markov_texts(rng, 150), *EDGE_CASE_TEXTS, "<s> </s>"]
    train_texts += train_texts[:20]
    eval_texts = [
        *train_texts[100:],
        *generate_markov_texts(rng, 30),
        "never seen w1 w8",
    ]
    model = kneser_ney.train(
        documents(spark, list(enumerate(train_texts))), order, sweeps=sweeps
    )
    reference = ReferenceModel(train_texts, order)
    assert (model.tokens, model.vocabulary) == (
        sum(reference.words.values()),
        len(reference.words),
    )
    scored_df = model.score(
        with_clashing_columns(documents(spark, [(None, t) for t in eval_texts]))
    )
    assert len(rows := scored_df.collect()) == len(eval_texts)
    for row in rows:
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.scores(row.text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_ngrams_repeated_across_batches_are_adjusted_once(spark):
    train_texts = [
        *generate_markov_texts(random.Random(7), 30),
        *EDGE_CASE_TEXTS,
        "a a a a a",
        *[None] * 8,
    ] * 3
    docs = documents(
        spark, [(n % 2 or None, text) for n, text in enumerate(train_texts)]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        model = kneser_ney.train(docs, sweeps=2)
    reference = ReferenceModel(train_texts, 3)
    assert len(rows := model.score(docs).collect()) == len(train_texts)
    for row in rows:
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.scores(row.text), rel=1e-9)


def test_training_shuffles_one_hash_per_ngram_and_no_text(spark, monkeypatch):
    shuffle_bytes, original_store = [], Scratch.store

    def measure_and_store(scratch, df):
        shuffle_bytes.append(sum_plan_metric(df, "Exchange", "shuffleBytesWritten"))
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", measure_and_store)
    rng, n_words = random.Random(3), 200_000
    rows = [(n, " ".join(random_words(rng, n_words // 4))) for n in range(4)]
    kneser_ney.train(documents(spark, rows), sweeps=1)
    assert len(shuffle_bytes) == 3 and max(shuffle_bytes) < 10 * n_words


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel(list(generate_markov_texts(random.Random(0), 100)), 3)
    for context in [
        (BEGIN,),
        (BEGIN, "w1"),
        ("w1", "w8"),
        ("new", "w1"),
        ("new", "new"),
    ]:
        probabilities = [
            reference.chance(context, word) for word in [*reference.words, "new"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_discounts_follow_chen_and_goodman():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert kneser_ney.estimate_discounts([100, 0, 0, 0]) == [0.5, 1.0, 1.5]


def test_saved_model_scores_long_text_and_is_not_overwritten(spark, tmp_path):
    rng = random.Random(5)
    model_dir = str(tmp_path / "a model")
    train_df = documents(spark, list(enumerate(generate_markov_texts(rng, 2000))))
    kneser_ney.train(train_df, 2, model_dir, sweeps=1)
    long_text = " ".join(generate_markov_texts(rng, 50_000))
    model = kneser_ney.KneserNeyModel.load(spark, model_dir)
    scored_row = model.score(documents(spark, [(1, long_text)])).first()
    assert scored_row.n_tokens == len(split(long_text)) + 1
    assert scored_row.base_score * 0.7 < scored_row.score < 0
    with pytest.raises(FileExistsError):
        kneser_ney.train(train_df, 2, model_dir)


def test_trains_and_scores_on_empty_corpus(spark):
    model = kneser_ney.train(documents(spark, []), sweeps=1)
    assert model.score(documents(spark, [(1, "a b")])).first()[2:] == (
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
    assert model.score(documents(spark, [])).collect() == []


def test_hash_table_resolves_fingerprint_collisions(tmp_path):
    table = PartitionedHashTable(f"file:{tmp_path}", "words", bits=1, check=np.uint8)
    table.write(
        0, np.array([1, 2, 3, 1 << 40], np.uint64), [np.array([10, 20, 10, 40])]
    )
    lookup_keys = np.array([3, 4, 2, 1 << 40, 1 << 41, 3], np.uint64)
    assert table.reader(lambda n: n[:, None])(lookup_keys).ravel().tolist() == [
        10,
        0,
        20,
        40,
        0,
        10,
    ]


def test_worker_fetches_remote_partitions_lazily_and_caches_them(spark, tmp_path):
    def list_cached_files():
        return set(Path(SparkFiles.getRootDirectory()).glob("*.arrow"))

    # A path without a URI scheme is accessed through Arrow, just like a remote path.
    table = PartitionedHashTable(str(tmp_path), "words", bits=1, check=np.uint8)
    initial_files = list_cached_files()
    table.write(0, np.array([5], np.uint64), [np.array([7])])
    table.write(1, np.array([1 << 63], np.uint64), [np.array([8])])
    assert [table.rows(1)[0][0].tolist() for _ in range(2)] == [[8], [8]]
    assert len(list_cached_files() - initial_files) == 1

    table.write(1, np.array([1 << 63, 3 << 62], np.uint64), [np.array([1, 2])])
    lookup = table.reader(lambda count: count[:, None])
    assert lookup(np.array([5, 3 << 62, 6], np.uint64)).tolist() == [[7], [2], [0]]
