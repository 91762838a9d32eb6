"""Read and publish helpers shared across jobs."""

import hashlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.rows import is_delete
from dotmend.operators.changes import winning_changes
from dotmend.operators.joins import semi_join, anti_join
from dotmend.operators.renames import (
    RepairResult,
    apply_renames,
    plan_renames,
    build_quarantine_changes,
)
from dotmend.operators.search import saved_search
from dotmend.operators.selection import ALL_JOBS, JobScope, filter_hits_by_jobs
from dotmend.options import RepairOptions
from dotmend.schema import (
    CATALOG,
    CHANGES,
    DOCUMENTS,
    FILE_KEY,
    HIT_KEY,
    HITS,
    JOB,
    QUARANTINE,
    SAVED_HITS,
    SAVED_SEARCHES,
    SEARCH_KEY,
    STORE,
    WORKLIST,
)
from dotmend.sources.scratch import materialize
from dotmend.sources.warehouse import TableFrames, Rewrite, Target, Warehouse


def read_store(tables: Warehouse, options: RepairOptions) -> DataFrame | None:
    """Read the file store table, or return None if configured to read files directly."""
    return None if options.locate else tables.read(STORE)


def read_hits(
    tables: Warehouse, workspaces: Collection[int] | None = None
) -> DataFrame:
    """Read the platform's current search hits, plus saved search hits if they were refreshed."""
    hits = tables.read(HITS, workspaces)
    if tables.has(SAVED_HITS):
        return hits.unionByName(
            tables.read(SAVED_HITS, workspaces), allowMissingColumns=True
        )
    return hits


def resolve_searches(
    tables: Warehouse, jobs: DataFrame, workspaces: Collection[int] | None = None
) -> DataFrame:
    """Materialize the current hits for ``jobs`` from platform results and saved search criteria."""
    hits = filter_hits_by_jobs(tables.read(HITS, workspaces).select(*HIT_KEY), jobs)
    if tables.has(SAVED_SEARCHES):
        searches = semi_join(tables.read(SAVED_SEARCHES, workspaces), jobs, SEARCH_KEY)
        hits = hits.unionByName(
            saved_search(tables.read(DOCUMENTS, workspaces), searches)
        )
    return materialize(hits)


def read_worklist(
    tables: Warehouse, scope: JobScope = ALL_JOBS, required: bool = True
) -> DataFrame:
    """Read the worklist items in ``scope``, dropping duplicates left by interrupted workers."""
    read = tables.read if required else tables.read_or_empty
    return read(WORKLIST, scope.workspace_ids).where(scope.covers()).distinct()


def find_new_files(
    target: Target, workspaces: Collection[int] | None = None
) -> DataFrame:
    """Return source files missing from the target catalog, excluding those the platform deleted."""
    existing_keys = target.read(CATALOG, workspaces).select(*FILE_KEY)
    deleted = winning_changes(target.read_or_empty(CHANGES, workspaces)).where(
        is_delete()
    )
    files = target.source.read(CATALOG, workspaces)
    return files.join(
        existing_keys.union(deleted.select(*FILE_KEY)), FILE_KEY, "left_anti"
    )


def append_new_files(target: Target, workspaces: Collection[int] | None = None) -> None:
    """Append ``find_new_files`` to the target catalog unless the source catalog is unchanged."""
    if not target.holds(CATALOG) or not target.source.has(CATALOG):
        return
    listing = "\n".join(sorted(target.source.read(CATALOG, workspaces).inputFiles()))
    digest = hashlib.sha256(listing.encode()).hexdigest()
    if target.marks.get("admitted_files") != digest:
        new_files = find_new_files(target, workspaces)
        target.publish(append={CATALOG: new_files}, marks={"admitted_files": digest})


def build_catalog_rewrite(
    target: Target, renames: DataFrame, among: Column | None = None
) -> Rewrite:
    """Build a rewrite that renames files in the target catalog to their ``new_filename``.

    Once the catalog is partitioned by workspace, only partitions with a rename are rewritten.
    ``among`` is a predicate that all renamed files are known to satisfy; other rows skip the join.
    """
    workspaces = target.touched(CATALOG, renames)
    predicate = F.lit(True) if among is None else among
    return Rewrite(lambda files: apply_renames(files, renames), predicate, workspaces)


def build_worklist_rewrite(
    target: Target,
    jobs: DataFrame,
    items: DataFrame,
    bulk_items: DataFrame | None = None,
) -> Rewrite:
    """Build a rewrite that replaces these jobs' worklist rows with ``items`` and ``bulk_items``."""

    def replace_job_items(worklist: DataFrame) -> DataFrame:
        return anti_join(worklist, jobs, JOB).unionByName(items)

    return Rewrite(
        replace_job_items, F.lit(True), target.touched(WORKLIST, jobs), bulk_items
    )


def publish_repair(
    target: Target,
    repair: RepairResult,
    extra_tables: TableFrames | None = None,
    **marks: object
) -> None:
    """Publish a repaired catalog together with its quarantine changes and any extra tables."""
    target.publish(
        extra_tables,
        rewrite={
            CATALOG: build_catalog_rewrite(
                target, plan_renames(repair.outcomes), repair.among
            )
        },
        merge={QUARANTINE: build_quarantine_changes(repair.outcomes)},
        marks=marks,
    )


def select_outcome_columns(outcomes: DataFrame) -> DataFrame:
    """Select each evaluated file's key, old filename, and new filename or error."""
    return outcomes.select(
        *FILE_KEY, F.col("filename").alias("old_filename"), "new_filename", "error"
    )
