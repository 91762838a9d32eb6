"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. All but
the last preserve the ``documents`` schema and pass extra columns through. Empty input produces
empty output. Each stage documents how it handles nulls, ties and duplicate rows.
"""

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend import build_session
from dotmend.llm import decontamination, jaccard, language, queries, substrings
from dotmend.llm.runtime import Scratch
from dotmend.sources.paths import Folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop the documents it cannot identify.

    Documents whose text is null or has no letters are always dropped. A null ``lang`` only excludes
    a row from training; if no row is labelled, all are dropped. Duplicate rows get the same result.
    """
    return language.train(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity of five-word shingles, with a threshold of 0.8.

    Keeps the lowest id in each connected component, with null ids sorting last. Duplicate rows
    collapse to one. Null and blank texts are never matched.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Other texts, including null and blank ones, are
    unchanged. Duplicate rows get the same result.
    """
    rows = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    cleaned = substrings.deduplicate_substrings(rows, window=20)
    cleaned = cleaned.where("n_removed = 0 OR n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Shorter items must match in full. Rows are checked independently; null and blank texts are kept.
    """
    benchmark = queries.read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences. A null text yields only an EOS token."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on a source's ``documents`` and return the output of the last stage.

    Args:
        folder: Where each stage's output is written as Parquet; see ``read_stage_result``.
            Rerunning with the same folder resumes after the last completed stage. By default,
            outputs are kept in the checkpoint directory until the application ends.

    Raises:
        ValueError: The folder contains results computed from different input files.
    """
    docs = queries.read(spark, sf_dir, "documents")
    output_dir = Folder(spark, folder or Scratch(spark).new_path())
    source_dir = Folder(spark, sf_dir)
    input_fingerprints = [
        source_dir.stamp(f"{table}.parquet") for table in ("documents", "benchmark")
    ]
    for name, stage in STAGES:
        if not output_dir.has(f"{name}.json"):
            # Each attempt writes to a unique directory, so partial output is never read.
            metadata = {
                "result": f"{name}/{uuid.uuid4().hex}",
                "inputs": input_fingerprints,
            }
            stage(spark, docs, sf_dir).write.parquet(
                output_dir.child(metadata["result"])
            )
            output_dir.create_text(f"{name}.json", json.dumps(metadata))
        elif _read_stage_metadata(output_dir, name)["inputs"] != input_fingerprints:
            raise ValueError(f"{output_dir.uri} holds results of other input files")
        docs = read_stage_result(spark, output_dir.uri, name)
    return docs


def read_stage_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the output that ``run`` wrote to ``folder`` for a completed stage."""
    output_dir = Folder(spark, folder)
    return spark.read.parquet(
        output_dir.child(_read_stage_metadata(output_dir, name)["result"])
    )


def _read_stage_metadata(place: Folder, name: str) -> dict:
    return json.loads(place.read_text(f"{name}.json"))


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline from the command line, and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "folder", help="where the stages' results go; give it again after a stop"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.source, args.folder)
    for name, _ in STAGES:
        print(f"{name}: {read_stage_result(spark, args.folder, name).count()} rows")


if __name__ == "__main__":
    main()
