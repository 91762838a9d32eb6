"""Change data capture (CDC) jobs for the platform's catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.functions.rows import is_delete
from dotmend.operators.changes import (
    diff_snapshots,
    merge_changes,
    name_history,
    winning_changes,
)
from dotmend.operators.keyed import DELETE_FLAG
from dotmend.operators.renames import evaluate_files, build_quarantine_changes
from dotmend.operators.selection import find_candidates
from dotmend.options import DEFAULTS, RepairOptions
from dotmend.plans.common import read_hits, read_store
from dotmend.schema import (
    CATALOG,
    CHANGE_ORDER,
    CHANGES,
    FILE_KEY,
    LONG,
    QUARANTINE,
    RENAMES,
    TEXT,
    TIME,
    Table,
    columns,
)
from dotmend.sources.scratch import materialize
from dotmend.sources.warehouse import Rewrite, Target, Warehouse

FILENAME_HISTORY = Table("filename_history")

# The latest change processed by incremental repair for each file, with its outcome.
HANDLED_CHANGES = Table(
    "handled_changes",
    columns(
        workspace_id=LONG,
        file_id=LONG,
        changed_at=TIME,
        change_id=LONG,
        old_filename=TEXT,
        new_filename=TEXT,
        error=TEXT,
    ),
    key=FILE_KEY,
    by_workspace=True,
)


def merge_catalog_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge all inserts, updates and deletes into the catalog and return it."""
    tables = Target(spark, source, target)
    changes = tables.read(CHANGES)
    merge = partial(merge_changes, changes=changes)
    tables.publish(
        rewrite={CATALOG: Rewrite(merge, F.lit(True), tables.touched(CATALOG, changes))}
    )
    return tables.read(CATALOG)


def filename_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return each file's filename history with validity intervals."""
    tables = Target(spark, source, target)
    tables.publish(
        {FILENAME_HISTORY: name_history(tables.read(CATALOG), tables.read(CHANGES))}
    )
    return tables.read(FILENAME_HISTORY)


def diff_catalog_snapshots(spark: SparkSession, source: str, other: str) -> DataFrame:
    """Compare the catalogs in two folders, such as a repair's source and target."""
    old_catalog, new_catalog = (
        Warehouse(spark, folder).read(CATALOG) for folder in (source, other)
    )
    return diff_snapshots(old_catalog, new_catalog)


def incremental_repair(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Repair only inserted or updated files, without reading the catalog.

    New filenames are written to the ``renames`` table and failures are quarantined. Each change is
    processed once: later runs handle only newer changes and publish nothing if there are none. If a
    newer change deletes a file or gives it an extension, its previous outcome is retracted. Returns
    the current outcomes.
    """
    tables = Target(spark, source, target)
    change_order = F.struct(*CHANGE_ORDER)
    watermark = F.col("handled")
    file_watermarks = tables.read_or_empty(HANDLED_CHANGES).select(
        *FILE_KEY, change_order.alias("handled")
    )
    new_changes = winning_changes(tables.read(CHANGES)).join(
        file_watermarks, FILE_KEY, "left"
    )
    new_changes = new_changes.where(watermark.isNull() | (change_order > watermark))

    candidates = find_candidates(
        new_changes.where(~is_delete()), read_hits(tables), options.images_only
    )
    candidates = candidates.select(*FILE_KEY, *CHANGE_ORDER, "filename", "location")
    retractions = new_changes.where(watermark.isNotNull()).join(
        candidates, FILE_KEY, "left_anti"
    )
    outcomes = materialize(
        evaluate_files(candidates, read_store(tables, options), options).unionByName(
            retractions.select(*FILE_KEY, *CHANGE_ORDER), allowMissingColumns=True
        )
    )

    if not tables.holds(HANDLED_CHANGES) or not outcomes.isEmpty():
        updates = outcomes.withColumnRenamed("filename", "old_filename")
        should_delete = F.col("new_filename").isNull().alias(DELETE_FLAG)
        tables.publish(
            merge={
                HANDLED_CHANGES: updates.select(HANDLED_CHANGES.columns),
                RENAMES: updates.select(*RENAMES.columns, should_delete),
                QUARANTINE: build_quarantine_changes(outcomes),
            }
        )
    return (
        tables.read(HANDLED_CHANGES)
        .where(F.col("old_filename").isNotNull())
        .drop("changed_at")
    )
