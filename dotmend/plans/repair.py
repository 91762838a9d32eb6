"""Jobs that repair the catalog in one pass, without a worklist."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.functions.signatures import WIDE_SIGNATURES, header_hex
from dotmend.operators import renames
from dotmend.operators.collisions import assign_unique_names
from dotmend.operators.joins import semi_join
from dotmend.operators.search import saved_search
from dotmend.operators.selection import (
    filter_hits_by_jobs,
    list_workspaces,
    filter_open_jobs,
)
from dotmend.options import DEFAULTS, RepairOptions
from dotmend.plans.common import (
    select_outcome_columns,
    publish_repair,
    read_hits,
    read_store,
)
from dotmend.reports.preview import find_name_collisions
from dotmend.schema import (
    CATALOG,
    DOCUMENTS,
    FILE_KEY,
    QUARANTINE,
    QUEUE,
    SAVED_SEARCHES,
    SEARCH_KEY,
    WORKSPACES,
)
from dotmend.sources.scratch import materialize
from dotmend.sources.warehouse import Target, Warehouse

EXTENDED_OPTIONS = RepairOptions(signatures=WIDE_SIGNATURES)


def plan_renames(
    spark: SparkSession, source: str, options: RepairOptions = DEFAULTS
) -> DataFrame:
    """Dry run: list extensionless images in the search results with their proposed filenames."""
    return renames.plan_renames(
        _examine_all_candidates(Warehouse(spark, source), options)
    )


def quarantine_errors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Quarantine unrepairable candidates with their errors, leaving the catalog unchanged."""
    tables = Target(spark, source, target)
    outcomes = _examine_all_candidates(tables, options)
    if tables.has(QUARANTINE):
        tables.publish(
            merge={QUARANTINE: renames.build_quarantine_changes(materialize(outcomes))}
        )
    else:
        tables.publish({QUARANTINE: renames.quarantine_errors(outcomes)})
    return tables.read(QUARANTINE)


def repair_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Repair the search results of all open jobs, and return the published catalog."""
    tables = Target(spark, source, target)
    _run_repair(
        tables,
        filter_hits_by_jobs(read_hits(tables), filter_open_jobs(tables.read(QUEUE))),
        options,
    )
    return tables.read(CATALOG)


def repair_all_file_types(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Repair files of any type in the search results, and return the published catalog."""
    tables = Target(spark, source, target)
    _run_repair(tables, read_hits(tables), replace(options, images_only=False))
    return tables.read(CATALOG)


def repair_keep_unknown(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Repair images in all search results, quarantining unknown types instead of appending a dot.

    Returns each candidate's final filename and its error, if any.
    """
    tables = Target(spark, source, target)
    outcomes = _run_repair(
        tables, read_hits(tables), replace(options, on_unknown="keep")
    )
    return outcomes.select(
        *FILE_KEY, F.coalesce("new_filename", "filename").alias("filename"), "error"
    )


def repair_from_disk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Repair images in all search results by reading them from disk, and return their headers.

    Requires the ``locate`` option, which tells executors where to find the files.
    """
    if options.locate is None:
        raise ValueError("reading real files needs the locate option")
    tables = Target(spark, source, target)
    outcomes = _run_repair(tables, read_hits(tables), options)
    header = header_hex(F.col("head")).alias("header")
    return outcomes.select(*FILE_KEY, header, "new_filename", "error")


def repair_from_saved_searches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Evaluate the saved searches of open jobs and repair the images of matching documents.

    Returns each candidate's outcome. A search with no matches is not an error.
    """
    tables = Target(spark, source, target)
    searches = semi_join(
        tables.read(SAVED_SEARCHES), filter_open_jobs(tables.read(QUEUE)), SEARCH_KEY
    )
    hits = saved_search(tables.read(DOCUMENTS), searches)
    return select_outcome_columns(_run_repair(tables, hits, options))


def repair_active_workspaces(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    workspace_ids: Collection[int] | None = None,
) -> DataFrame:
    """Repair the given workspaces (default: all active ones), and return their catalog rows.

    Only their partitions are read and overwritten. A catalog that is not yet partitioned by
    workspace is migrated to that layout once, in the same write as the repair.
    """
    tables = Target(spark, source, target)
    if workspace_ids is None:
        workspace_ids = list_workspaces(tables.read(WORKSPACES).where("is_active"))
    files = tables.read(CATALOG, workspace_ids)
    hits = read_hits(tables, workspace_ids)
    store = read_store(tables, options)
    publish_repair(tables, renames.repair_catalog(files, hits, store, options))
    return tables.read(CATALOG, workspace_ids)


def resolve_rename_collisions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Repair images in all search results, avoiding filename collisions within a document.

    Colliding names are suffixed with the file ID, e.g. ``scan_17.jpg``. Returns those files.
    """
    tables = Target(spark, source, target)
    files = tables.read(CATALOG)
    plan = renames.repair_catalog(
        files, read_hits(tables), read_store(tables, options), options
    )
    collisions = find_name_collisions(files, plan.outcomes).select(
        *FILE_KEY, "document_id", F.col("new_filename").alias("planned_filename")
    )
    resolved = assign_unique_names(
        materialize(collisions), plan.catalog, options.max_name_length
    )
    resolved = materialize(resolved)
    unique_names = resolved.select(*FILE_KEY, F.col("new_filename").alias("unique"))
    outcomes = plan.outcomes.join(unique_names, FILE_KEY, "left")
    outcomes = outcomes.withColumn("new_filename", F.coalesce("unique", "new_filename"))
    publish_repair(tables, replace(plan, outcomes=outcomes))
    return resolved


def repair_trailing_dots(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = EXTENDED_OPTIONS,
) -> DataFrame:
    """Reprocess images that earlier repairs left with a trailing dot, using extended signatures.

    Returns each image's outcome. Images whose type is still unknown keep the dot and are quarantined.
    """
    tables = Target(spark, source, target)
    repair = renames.repair_bare_dots(
        tables.read(CATALOG), read_store(tables, options), options
    )
    publish_repair(tables, repair)
    return select_outcome_columns(repair.outcomes)


def repair_wrong_extensions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Fix wrong or missing extensions in image names that contain a dot, which other repairs skip.

    Returns the outcome for each image whose detected type does not match its filename suffix.
    """
    tables = Target(spark, source, target)
    repair = renames.repair_misnamed(
        tables.read(CATALOG), read_store(tables, options), options
    )
    publish_repair(tables, repair)
    return select_outcome_columns(repair.outcomes)


def _examine_all_candidates(tables: Warehouse, options: RepairOptions) -> DataFrame:
    files = tables.read(CATALOG)
    hits = read_hits(tables)
    return renames.evaluate_candidates(
        files, hits, read_store(tables, options), options
    )


def _run_repair(tables: Target, hits: DataFrame, options: RepairOptions) -> DataFrame:
    files = tables.read(CATALOG)
    store = read_store(tables, options)
    repair = renames.repair_catalog(files, hits, store, options)
    publish_repair(tables, repair)
    return repair.outcomes
