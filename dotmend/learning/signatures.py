"""Mine magic numbers from files that already have an extension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.learning.examples import label_files, majority_vote
from dotmend.operators.joins import lookup_join, semi_join
from dotmend.sources.scratch import materialize

MIN_SIGNATURE_BYTES = 2


def mine_signatures(
    files: DataFrame, store: DataFrame, min_examples: int = 20, min_percent: int = 95
) -> DataFrame:
    """Find the shortest 2- to 8-byte prefixes with enough support and agreement on an extension.

    ``n_dotless`` is the number of extensionless files that each signature matches. Files are
    aggregated by header first, so only distinct headers are exploded into prefixes.
    """
    count_aggs = [F.sum("n").alias("n"), F.sum("n_dotless").alias("n_dotless")]
    label_counts = (
        label_files(files, store)
        .where(F.octet_length("head") >= MIN_SIGNATURE_BYTES)
        .groupBy("head", "label")
        .agg(F.count("*").alias("n"), F.count_if("dotless").alias("n_dotless"))
        .withColumn("signature", _explode_prefixes(F.hex("head")))
        .groupBy("signature", "label")
        .agg(*count_aggs)
    )
    n_examples = F.col("n_examples")
    candidates = materialize(
        majority_vote(label_counts, ["signature"], count_aggs[1])
        .where(
            (n_examples >= min_examples)
            & (100 * F.col("n_agree") >= min_percent * n_examples)
        )
        .withColumnRenamed("label", "extension")
    )
    prefixes = candidates.select(
        "signature", _explode_prefixes(F.col("signature")).alias("stem")
    )
    prefixes = prefixes.where(F.col("stem") != F.col("signature"))
    redundant = semi_join(
        prefixes, candidates.select(F.col("signature").alias("stem")), ["stem"]
    )
    return candidates.join(redundant, "signature", "left_anti")


def _explode_prefixes(hex_str: Column) -> Column:
    lengths = F.sequence(F.lit(2 * MIN_SIGNATURE_BYTES), F.length(hex_str), F.lit(2))
    return F.explode(F.transform(lengths, lambda length: F.left(hex_str, length)))


def fill_unknown_types(df: DataFrame, signatures: DataFrame) -> DataFrame:
    """Fill each empty ``extension`` from the mined signature that matches ``head``.

    Signatures are joined on the prefixes of the distinct headers, so there can be any number of
    them. No mined signature is a prefix of another, so each header matches at most one.
    """
    is_unknown = F.col("extension") == ""
    headers = df.where(
        is_unknown & (F.octet_length("head") >= MIN_SIGNATURE_BYTES)
    ).select("head")
    prefixes = headers.distinct().withColumn(
        "signature", _explode_prefixes(F.hex("head"))
    )
    extension_lookup = signatures.select(
        "signature", F.col("extension").alias("learned")
    )
    matches = lookup_join(prefixes, extension_lookup, ["signature"], "inner").drop(
        "signature"
    )
    joined = lookup_join(df, matches, ["head"])
    return joined.withColumn("extension", F.coalesce("learned", "extension")).drop(
        "learned"
    )
