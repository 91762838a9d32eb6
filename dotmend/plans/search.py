"""Jobs that resolve searches to their matching documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.functions.rows import is_extensionless_image
from dotmend.operators.joins import lookup_join
from dotmend.operators.search import predicate_search, saved_search, with_attachments
from dotmend.plans.common import read_hits
from dotmend.schema import CATALOG, DOCUMENT_KEY, DOCUMENTS, SAVED_HITS, SAVED_SEARCHES
from dotmend.sources.warehouse import Target, Warehouse

# Default search predicates, applicable to any workspace.
STANDARD_SEARCHES = {
    "recent_scans": "doc_kind IN ('scan', 'fax') AND doc_date >= DATE '2021-01-01'",
    "replies": "startswith(title, 'RE:')",
    "loose_non_mail": "parent_id IS NULL AND doc_kind <> 'mail'",
}


def evaluate_saved_searches(spark: SparkSession, source: str) -> DataFrame:
    """Return the matching document IDs for every saved search."""
    tables = Warehouse(spark, source)
    return saved_search(tables.read(DOCUMENTS), tables.read(SAVED_SEARCHES))


def refresh_saved_search_hits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the current results of saved searches as hits available to every job.

    The results overwrite the previous refresh and are stored separately, so the platform's hits
    stay live. Returns hits from both sources; saved search hits have no ``fetched_at``.
    """
    tables = Target(spark, source, target)
    saved_hits = saved_search(tables.read(DOCUMENTS), tables.read(SAVED_SEARCHES))
    tables.publish(
        {SAVED_HITS: saved_hits}, marks={SAVED_HITS.name: tables.version + 1}
    )
    return read_hits(tables)


def search_by_predicates(
    spark: SparkSession,
    source: str,
    conditions: Mapping[str, Column | str] = STANDARD_SEARCHES,
) -> DataFrame:
    """Select documents matching named predicates on any of their columns, in a single pass."""
    return predicate_search(Warehouse(spark, source).read(DOCUMENTS), conditions)


def scope_with_attachments(spark: SparkSession, source: str) -> DataFrame:
    """Recursively expand searches to attachments, and count extensionless images per document."""
    tables = Warehouse(spark, source)
    images = tables.read(CATALOG).where(is_extensionless_image())
    counts = images.groupBy(*DOCUMENT_KEY).agg(F.count("*").alias("n_dotless"))
    expanded_hits = with_attachments(read_hits(tables), tables.read(DOCUMENTS))
    return lookup_join(expanded_hits, counts, DOCUMENT_KEY).fillna({"n_dotless": 0})
