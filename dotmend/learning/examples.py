"""Build training examples from file headers, using existing extensions as labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.names import extension_of, normalize_extension
from dotmend.functions.rows import is_extensionless
from dotmend.functions.signatures import HEADER_BYTES
from dotmend.operators.joins import lookup_join
from dotmend.operators.renames import read_file_headers
from dotmend.schema import FILE_KEY


def label_files(
    files: DataFrame, store: DataFrame, n_bytes: int | None = HEADER_BYTES
) -> DataFrame:
    """Return readable catalog rows with ``head``, a nullable ``label`` and a ``dotless`` flag."""
    label = normalize_extension(F.col("extension")).alias("label")
    labelled = files.withColumn("extension", extension_of(F.col("filename")))
    labelled = labelled.select(
        *FILE_KEY, "location", label, is_extensionless().alias("dotless")
    )
    return lookup_join(
        labelled, read_file_headers(store, n_bytes), ["location"], "inner"
    )


def majority_vote(
    label_counts: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the most frequent ``label`` in each group, breaking ties by lowest label.

    Expects one row per group and ``label``, with its count in ``n``. Also returns the top label's
    count (``n_agree``), the labelled total (``n_examples``) and any extra aggregates. Null labels
    are excluded from the vote.
    """
    has_label = F.col("label").isNotNull()
    winner = F.min(F.when(has_label, F.struct((-F.col("n")).alias("deficit"), "label")))
    return label_counts.groupBy(*group_cols).agg(
        winner["label"].alias("label"),
        F.sum(F.when(has_label, F.col("n"))).alias("n_examples"),
        (-winner["deficit"]).alias("n_agree"),
        *extra_aggs,
    )
