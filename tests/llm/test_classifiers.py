import random

import numpy as np
import pyarrow as pa
import pytest

from dotmend.llm import language, quality, subwords
from dotmend.llm.subwords import Example, FeatureConfig, TrainingConfig
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns

FAST_TRAINING = TrainingConfig(steps=3000)

# Synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka ri to na mi su en la".split(),
    "bb": "sch ung ter ö keit en la".split(),
    "cc": "eau oi é ment que en la".split(),
}


def random_sentence(rng, lang, n_words):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def corrupt_text(rng, text):
    """Return a randomly corrupted, low-quality version of the text."""
    words = text.split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * len(words)]
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    rows = [
        (random_sentence(rng, lang, rng.randint(1, 60)), lang)
        for lang in list(SYLLABLES) * 200
    ]
    rows += [(None, "zz"), ("123", "zz"), ("unlabelled", None), rows[0]]
    train_df = with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )
    return language.train(train_df, training=FAST_TRAINING)


def test_identifies_and_accepts_held_out_documents(spark, language_model):
    rng = random.Random(1)
    rows = [(random_sentence(rng, lang, 30), lang) for lang in list(SYLLABLES) * 100]
    docs = with_clashing_columns(
        spark.createDataFrame(rows + rows[:1], "text string, lang string")
    )
    predictions = language_model.identify(docs).collect()
    assert language_model.languages == list(SYLLABLES) and len(predictions) == 301
    assert all(
        row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in predictions
    )
    assert language_model.accepted(docs).collect() == docs.collect()


def test_rejects_texts_without_letters_or_in_unknown_script(spark, language_model):
    docs = documents(
        spark, list(enumerate([None, "", " \n", "12 + 3 😀", "完全に未知の言語です"]))
    )
    *no_letter_rows, unknown_script_row = language_model.identify(docs).collect()
    assert {row[2:] for row in no_letter_rows} == {("und", 0.0, True)}
    assert unknown_script_row.lang_pred in SYLLABLES and unknown_script_row.rejected
    assert language_model.accepted(docs).collect() == []


def test_language_prediction_uses_full_text_of_long_document(spark, language_model):
    rng = random.Random(2)
    text = f"{random_sentence(rng, 'aa', 50_000)} {random_sentence(rng, 'cc', 400_000)}"
    assert (
        language_model.identify(documents(spark, [(1, text)])).first().lang_pred == "cc"
    )


def test_single_word_scores_are_calibrated(spark, language_model):
    rng = random.Random(3)
    rows = [(random_sentence(rng, lang, 1), lang) for lang in list(SYLLABLES) * 300]
    predictions = language_model.identify(
        spark.createDataFrame(rows, ["text", "lang"])
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in predictions])
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.1
    )


def test_saved_models_round_trip_and_are_not_overwritten(
    spark, language_model, tmp_path
):
    docs = documents(spark, list(enumerate([*EDGE_CASE_TEXTS, "kari eau"])))
    model_dir = str(tmp_path)
    train_df = spark.createDataFrame(
        [("kari", 1), ("mi", 1), ("!!", 0)], "text string, quality int"
    )
    quality_model = quality.train(train_df, FAST_TRAINING)
    for model, method in [(language_model, "identify"), (quality_model, "score")]:
        model.save(spark, model_dir)
        loaded = type(model).load(spark, model_dir)
        assert (
            getattr(loaded, method)(docs).collect()
            == getattr(model, method)(docs).collect()
        )
        with pytest.raises(FileExistsError):
            model.save(spark, model_dir)


def test_stricter_calibration_target_raises_threshold():
    logits = np.linspace(0.01, 8, 2000)
    misclassified = np.random.default_rng(0).random(2000) > 1 / (1 + np.exp(-logits))
    classifier = subwords.Classifier(
        FeatureConfig(), logits[:, None], np.array([[1.0, 0.0]])
    )
    examples = [
        Example(int(misclassified[i]), np.array([i]), np.ones(1), 500)
        for i in range(2000)
    ]
    lenient, strict = (
        language.calibrate(classifier, examples, target).threshold
        for target in (0.8, 0.99)
    )
    assert lenient == 0.5 and 0.85 < strict < 0.99


def test_empty_training_set_predicts_undetermined_language(spark):
    model = language.train(spark.createDataFrame([], "text string, lang string"))
    assert model.identify(documents(spark, [(1, "kari")])).first()[2:] == (
        "und",
        0.0,
        True,
    )


def test_quality_model_separates_clean_and_corrupted_held_out_texts(spark):
    rng = random.Random(4)
    texts = [
        random_sentence(rng, rng.choice(list(SYLLABLES)), rng.randint(10, 80))
        for _ in range(900)
    ]
    rows = [
        (text, 1) if n % 4 else (corrupt_text(rng, text), 0)
        for n, text in enumerate(texts)
    ]
    edge_cases = [
        (None, 0),
        ("unlabelled", None),
        ("mislabelled", 7),
        ("both", 0),
        ("both", 1),
        rows[0],
    ]
    train_df, test_df = (
        with_clashing_columns(
            spark.createDataFrame(split_rows, "text string, quality int")
        )
        for split_rows in (rows[:600] + edge_cases, rows[600:])
    )
    model = quality.train(train_df, FAST_TRAINING)
    assert (
        np.mean(
            [row.predicted == row.quality for row in model.score(test_df).collect()]
        )
        > 0.98
    )

    texts = [*EDGE_CASE_TEXTS, texts[1] * 5000, texts[1] + " BUY!!" * 500_000]
    predictions = model.score(
        documents(spark, [(None, text) for text in texts])
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    assert predictions[0].score == predictions[1].score == predictions[2].score
    assert [row.predicted for row in predictions[-2:]] == [1, 0]
    assert model.score(documents(spark, [])).collect() == []


def test_quality_model_handles_empty_and_single_class_training_sets(spark):
    docs = documents(spark, [(1, "anything"), (2, None)])
    schema = "text string, quality int"
    empty_model = quality.train(spark.createDataFrame([], schema))
    assert [row[2:] for row in empty_model.score(docs).collect()] == [
        (0.5, 1),
        (0.5, 1),
    ]
    negative_only_model = quality.train(
        spark.createDataFrame([("bad", 0)], schema), FAST_TRAINING
    )
    assert [row.predicted for row in negative_only_model.score(docs).collect()] == [
        0,
        0,
    ]


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = (
        [("a", f"text {n}") for n in range(500)]
        + [("b", "copy")] * 300
        + [("b", "other")]
    )
    labelled_df = spark.createDataFrame(rows, "label string, text string")
    sample = subwords.draw_sample(
        labelled_df, FeatureConfig(), TrainingConfig(max_examples=20)
    )
    assert sample.counts.tolist() == [500, 301]
    assert np.bincount([example.label for example in sample.examples]).tolist() == [
        10,
        2,
    ]
    capped_sample = subwords.draw_sample(
        labelled_df, FeatureConfig(), TrainingConfig(max_examples=20, max_features=120)
    )
    assert 0 < sum(len(example.features) for example in capped_sample.examples) <= 120


def test_batch_logits_match_training_feature_bags():
    config = FeatureConfig(word_pairs=True, bits=10)
    weights = np.random.default_rng(0).normal(size=(3, 1 << 10)).astype(np.float32)
    weights[:, 0] = 0
    texts = pa.array([*EDGE_CASE_TEXTS, "a a b a", "a é\nb"])
    logits, _ = subwords._HashedFeatures(texts, config).logits(weights)
    for i, actual in enumerate(logits):
        buckets, frequencies, _ = subwords._HashedFeatures(
            texts[i : i + 1], config
        ).bag()
        expected = weights[:, np.frombuffer(buckets, np.int32)] @ np.frombuffer(
            frequencies, np.float32
        )
        assert actual == pytest.approx(expected, abs=1e-5)
