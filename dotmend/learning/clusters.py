"""Cluster unrecognised files by header similarity, without pairwise comparisons.

A format fixes some header bytes and lets others vary, so each header is expanded into a fixed set
of wildcard patterns. Patterns are scored by support (the number of matching files) times the
number of fixed bytes. Each header joins the cluster of the most frequent header that matches its
top-scoring pattern. This groups variants and corrupt copies of a format with its typical files,
and does not require the number of clusters in advance.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.chance import seeded_hash
from dotmend.functions.signatures import HEADER_BYTES, detect_image_type, header_hex
from dotmend.learning.examples import label_files, majority_vote
from dotmend.operators.joins import (
    broadcast_if_small,
    broadcast_or_shuffle,
    lookup_join,
)
from dotmend.operators.keyed import latest_per_key
from dotmend.operators.ordered import top_per_group
from dotmend.session import get_shuffle_partitions
from dotmend.sources.scratch import materialize

# Cluster label for outlier files.
NOISE_CLUSTER = "other"

# A pattern wildcards up to this many bytes anywhere, or all bytes after a prefix of these lengths.
MAX_WILDCARDS = 3
PREFIX_BYTES = (2, 3, 4)

# Minimum ratio of a pattern's support to the support expected from random headers.
MIN_LIFT = 20


def _build_pattern_masks() -> list[int]:
    """Return a signed 64-bit mask for each pattern, with the bits of its fixed bytes set."""
    positions = range(HEADER_BYTES)
    sizes = range(HEADER_BYTES - MAX_WILDCARDS, HEADER_BYTES + 1)
    patterns = [fixed for size in sizes for fixed in combinations(positions, size)]
    patterns += [positions[:n] for n in PREFIX_BYTES]
    return [
        int.from_bytes([0xFF * (p in fixed) for p in positions], signed=True)
        for fixed in patterns
    ]


def assign_clusters(
    files: DataFrame, store: DataFrame, min_files: int = 5
) -> DataFrame:
    """Return readable catalog rows of unknown type with a ``cluster``: a typical header in hex."""
    unknown_files = store.where(detect_image_type(F.col("content")) == "")
    labelled_files = materialize(label_files(files, unknown_files))
    # Count distinct locations, not catalog rows, so a shared placeholder file is not overweighted.
    header_counts = materialize(
        labelled_files.groupBy("head").agg(F.count_distinct("location").alias("n"))
    )

    patterns = _explode_patterns(header_counts)
    n_fixed_bits = F.bit_count("mask")
    expected_support = F.when(
        n_fixed_bits > 0, header_counts.count() / F.pow(2.0, n_fixed_bits)
    ).otherwise(0)
    frequent_patterns = materialize(
        patterns.groupBy("mask", "bits")
        .agg(F.sum("n").alias("support"))
        .where(
            F.col("support")
            >= F.greatest(F.lit(min_files), MIN_LIFT * expected_support)
        )
    )
    matches = lookup_join(
        patterns, broadcast_or_shuffle(frequent_patterns), ["mask", "bits"], "inner"
    )
    scored = matches.withColumn("explained", F.col("support") * n_fixed_bits)
    best_patterns = latest_per_key(scored, ["head"], ["explained", "mask"])
    centres = latest_per_key(
        matches.select("mask", "bits", "n", "head"), ["mask", "bits"], ["n", "head"]
    )
    centres = centres.select("mask", "bits", F.col("head").alias("centre"))
    header_centres = lookup_join(best_patterns, centres, ["mask", "bits"], "inner")
    header_centres = materialize(header_centres.select("head", "centre"))
    # A centre may itself be assigned to another centre, so reassign its members there too.
    centre_clusters = header_centres.select(
        F.col("head").alias("centre"), F.hex("centre").alias("cluster")
    )
    clusters = lookup_join(header_centres, centre_clusters, ["centre"], "inner").drop(
        "centre"
    )
    assignments = lookup_join(
        labelled_files, broadcast_if_small(clusters, beside=labelled_files), ["head"]
    )
    return assignments.fillna({"cluster": NOISE_CLUSTER})


def _explode_patterns(header_counts: DataFrame) -> DataFrame:
    def hex_to_long(hex_str: Column) -> Column:
        return F.conv(hex_str, 16, -10).cast("long")

    # Treat bytes past the end of a short file as wildcards.
    length_mask = F.rpad(
        F.repeat(F.lit("FF"), F.octet_length("head")), 2 * HEADER_BYTES, "0"
    )
    masks = F.transform(
        F.lit(_build_pattern_masks()), lambda mask: mask.bitwiseAND(F.col("present"))
    )
    return (
        header_counts.repartition(
            get_shuffle_partitions(header_counts.sparkSession), "head"
        )
        .withColumns(
            {
                "header": hex_to_long(header_hex(F.col("head"))),
                "present": hex_to_long(length_mask),
            }
        )
        .select("head", "n", "header", F.explode(F.array_distinct(masks)).alias("mask"))
        .select(
            "head", "n", "mask", F.col("header").bitwiseAND(F.col("mask")).alias("bits")
        )
    )


def describe_clusters(
    assignments: DataFrame, n_examples: int = 3, seed: int = 0
) -> DataFrame:
    """Sample up to ``n_examples`` stored files per cluster and attach a cluster summary.

    The summary has the typical header as text, the file counts and the most frequent extension.
    """
    label_counts = assignments.groupBy("cluster", "label").agg(
        F.count("*").alias("n"), F.count_if("dotless").alias("dotless")
    )
    count_aggs = F.sum("n").alias("n_files"), F.sum("dotless").alias("n_dotless")
    summary = majority_vote(label_counts, ["cluster"], *count_aggs)
    stored_files = assignments.select(
        "cluster", "location", F.hex("head").alias("header")
    ).distinct()
    sort_keys = [seeded_hash(seed, "location"), "location"]
    samples = top_per_group(
        stored_files, ["cluster"], sort_keys, n_examples, "example_no"
    )
    return summary.join(samples, "cluster").select(
        "cluster",
        F.when(
            F.col("cluster") != NOISE_CLUSTER, _hex_to_ascii(F.col("cluster"))
        ).alias("as_text"),
        "n_files",
        "n_dotless",
        F.col("label").alias("usual_extension"),
        "example_no",
        "location",
        "header",
    )


def _hex_to_ascii(hex_str: Column) -> Column:
    """Decode hex to ASCII text, replacing non-printable bytes with dots."""
    hex_bytes = F.regexp_extract_all(hex_str, F.lit(".."), 0)
    printable = F.transform(
        hex_bytes, lambda b: F.when(b.between("20", "7E"), b).otherwise("2E")
    )
    return F.unhex(F.array_join(printable, "")).cast("string")
