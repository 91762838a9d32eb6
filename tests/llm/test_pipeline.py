import random

import pytest

import corpus_pipeline
from tests.llm.corpora import with_clashing_columns
from tests.llm.test_classifiers import SYLLABLES, random_sentence
from tests.support import stopped

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def planted(spark, tmp_path):
    """Write a corpus of 90 clean documents plus test cases for each stage (ids 100 and up)."""
    rng = random.Random(0)
    rows = [
        (n, random_sentence(rng, lang, 200), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    benchmark_text = random_sentence(rng, "aa", 15)
    unique_text = random_sentence(rng, "aa", 100)
    duplicate_passage = " ".join(rows[3][1].split()[:60])
    rows += [
        (100, None, "aa"),
        (101, "12 34", None),
        (102, rows[0][1], "aa"),
        (103, rows[0][1] + " kari", None),
        (104, f"{duplicate_passage}\n{unique_text}", "aa"),
        (105, duplicate_passage, "aa"),
        (106, f"{random_sentence(rng, 'aa', 50)} {benchmark_text.upper()}", "aa"),
        (107, random_sentence(rng, "bb", 30_000), None),
        (None, random_sentence(rng, "cc", 50), "cc"),
        rows[5],
    ]
    docs = spark.createDataFrame(
        [(*row, None, len(row[1] or "")) for row in rows], DOCUMENT_SCHEMA
    )
    with_clashing_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), unique_text


def test_each_stage_removes_only_expected_content(spark, planted):
    corpus_dir, unique_text = planted
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected = {row.doc_id: row.asDict() for row in docs.collect()}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [(100, 101), (102, 103), (105,), (106,)], strict=True
    ):
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        schema, docs = docs.schema, spark.read.parquet(f"{corpus_dir}/{name}")
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if name == "substring_dedup":
            expected[104] |= {"text": unique_text, "n_chars": len(unique_text)}
        assert docs.schema == schema
        assert {row.doc_id: row.asDict() for row in docs.collect()} == expected
    assert docs.count() == len(expected)
    assert {row.doc_id for row in pack(spark, docs, corpus_dir).collect()} == set(
        expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = spark.createDataFrame([], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []


def test_interrupted_run_resumes_unless_input_changed(spark, planted, monkeypatch):
    (corpus_dir, _), stage_calls = planted, []

    def make_filter_stage(limit):
        def stage(spark, docs, sf_dir):
            stage_calls.append(limit)
            return docs.where(f"doc_id < {limit}")

        return f"below_{limit}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(4), make_filter_stage(3), make_filter_stage(2)],
    )
    output_dir = f"{corpus_dir}/results"
    with stopped(at_publication=2):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    assert corpus_pipeline.run(spark, corpus_dir, output_dir).count() == 2
    assert corpus_pipeline.read_stage_result(spark, output_dir, "below_3").count() == 3
    assert stage_calls == [4, 3, 3, 2]

    new_item_df = spark.createDataFrame([(2, "new")], "item_id long, text string")
    new_item_df.write.parquet(f"{corpus_dir}/benchmark.parquet", mode="append")
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
