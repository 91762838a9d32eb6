"""Queries that run each operator on a full source table with its production parameters.

Each query returns a report with one row per input row or document chunk. Call the operators
directly for the underlying texts, spans, token ids and models.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.llm import (
    decontamination,
    jaccard,
    kneser_ney,
    language,
    packing,
    quality,
    substrings,
    templates,
    tokens,
    urls,
    vector_search,
)
from dotmend.llm.runtime import broadcast_by_row_count, keep

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Crawl rules by domain and path. These take precedence over BLOCKED_WORDS.
SITE_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}

# URL keywords that indicate adult, advertising, gambling, pill, piracy and spam sites.
BLOCKED_WORDS = (
    "ads adserver adult bets betting casino casinos gambling jackpot pills poker porn spam torrent "
    "viagra warez xxx"
).split()


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL for a query. Not every query has one."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th id, excluding self-matches."""
    vector = vector_search.quantize(F.col("embedding"), 1024).alias("vector")
    vectors = read(spark, source, "embeddings").select("vec_id", vector)
    return vector_search.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the quality of every document, holding out a third of them from training."""
    docs = _read_documents(spark, source)
    held_out = _is_held_out(3, 1)
    labels = read(spark, source, "labels").where(~held_out).select("doc_id", "quality")
    model = quality.train(
        docs.join(broadcast_by_row_count(keep(labels.distinct())), "doc_id")
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a trigram language model trained on six of seven folds."""
    docs = _read_documents(spark, source)
    held_out = _is_held_out(7, 2)
    model = kneser_ney.train(docs.where(~held_out), order=3)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = templates.extract_text(
        read(spark, source, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return pack_documents(_read_documents(spark, source), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    tokenizer_path = tokens.resolve_tokenizer_path(TOKENIZER_FILE, tokenizers)
    chunks = tokens.tokenize_and_split(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS)
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL by its site ``rule``, falling back to a ``blocked_word``."""
    site_rules = [(verdict, pattern, 1) for pattern, verdict in SITE_RULES.items()]
    word_rules = [(urls.BLOCK, f"*^{word}^", 0) for word in BLOCKED_WORDS]
    pages = read(spark, source, "pages").select("page_id", "url")
    rule = F.col("rule")
    is_site_rule = rule.isin(*SITE_RULES)
    return urls.apply_url_rules(
        pages, urls.build_rule_table(spark, site_rules + word_rules)
    ).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, rule).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.btrim(rule, F.lit("*^"))).alias("blocked_word"),
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard.similarity_join(
        _read_documents(spark, source), width=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document results of substring deduplication with a 20-word window."""
    deduplicated = substrings.deduplicate_substrings(
        _read_documents(spark, source), window=20
    )
    # Only whitespace other than a single space needs normalizing.
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram from a benchmark item."""
    benchmark = read(spark, source, "benchmark")
    overlap = decontamination.measure_contamination(
        _read_documents(spark, source), benchmark, window=10
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify the language of every document with a model trained on four of five folds."""
    docs = read(spark, source, "documents")
    held_out = _is_held_out(5, 0)
    model = language.train(docs.where(~held_out))
    return model.identify(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read(spark, source, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int, test_fold: int) -> Column:
    """Return whether a document is in the test fold. Documents with a null id never are."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(test_fold)
