"""A join key for matching results to documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc", "text_hash"]


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which are never null and match only for equal texts."""
    return [doc_id_nulls_last(), F.xxhash64("text").alias("text_hash")]


def doc_id_nulls_last() -> Column:
    """Return the document id, replacing null with the maximum long value so that it sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc")


def salted_hash(*columns: str) -> Column:
    """Hash the columns with the partition id as a salt, to distribute skewed keys evenly.

    Equal rows from different input partitions get different hashes. Unlike a random number or row
    position, the partition id is stable across task retries.
    """
    return F.xxhash64(*columns, F.spark_partition_id())


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the key and nest the input columns in a ``row`` struct to avoid name clashes in joins."""
    return docs.select(*document_key(), F.struct("*").alias("row"))
