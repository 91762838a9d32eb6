"""Jobs that keep a repaired catalog in sync with ongoing changes to the platform's catalog."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.functions.rows import has_status, is_delete
from dotmend.operators.changes import winning_changes
from dotmend.operators.joins import (
    broadcast_if_small,
    broadcast_or_shuffle,
    split_by_bloom_filter,
)
from dotmend.operators.keyed import DELETE_FLAG, delete_where, upsert
from dotmend.operators.renames import (
    apply_renames,
    evaluate_files,
    plan_renames,
    build_quarantine_changes,
    repair_catalog,
)
from dotmend.operators.selection import (
    filter_eligible_files,
    find_candidates,
    filter_open_jobs,
)
from dotmend.operators.worklist import apply_repair_outcomes, split_by_jobs
from dotmend.options import DEFAULTS, RepairOptions
from dotmend.plans.common import (
    append_new_files,
    find_new_files,
    select_outcome_columns,
    read_store,
    build_worklist_rewrite,
    resolve_searches,
)
from dotmend.schema import (
    CATALOG,
    CHANGE_ORDER,
    CHANGES,
    DOCUMENT_KEY,
    DOCUMENTS,
    FILE_KEY,
    HITS,
    INT,
    JOB,
    LONG,
    QUARANTINE,
    QUEUE,
    SAVED_SEARCHES,
    TEXT,
    TIME,
    WORKLIST,
    JobStatus,
    Table,
    columns,
)
from dotmend.sources.scratch import materialize, scratch_scope
from dotmend.sources.warehouse import Rewrite, Target

# The outcome for each processed file: its rename while still in effect, or its error.
LIVE_OUTCOMES = Table(
    "live_outcomes",
    columns(
        workspace_id=LONG,
        file_id=LONG,
        old_filename=TEXT,
        new_filename=TEXT,
        error=TEXT,
        repaired_in=INT,
    ),
    key=FILE_KEY,
    by_workspace=True,
)

# Per-file watermark: the latest change that has been applied.
LIVE_EDITS = Table(
    "live_edits",
    columns(workspace_id=LONG, file_id=LONG, changed_at=TIME, change_id=LONG),
    key=FILE_KEY,
    by_workspace=True,
)

_PASSES = "live_passes"

# Failed files are never retried, so later passes do not rewrite their bulk worklist items.
_FAILURES = "live_failures"

# Tables that, together with the edits, determine which files a pass must evaluate.
_SEARCH_INPUTS = (CATALOG, QUEUE, HITS, SAVED_SEARCHES, DOCUMENTS)


def repair_new_arrivals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Append new source files to the target, repairing those selected by an open job.

    Existing target rows, including their renames, are unchanged. For a new target, all files count
    as new. Returns the outcome of each new file that was evaluated.
    """
    tables = Target(spark, source, target)
    target_has_catalog = tables.holds(CATALOG)
    new_files = (
        materialize(find_new_files(tables))
        if target_has_catalog
        else tables.read(CATALOG)
    )
    hits = resolve_searches(tables, filter_open_jobs(tables.read(QUEUE)))
    repair = repair_catalog(new_files, hits, read_store(tables, options), options)
    quarantine_changes = {QUARANTINE: build_quarantine_changes(repair.outcomes)}
    if target_has_catalog:
        tables.publish(append={CATALOG: repair.catalog}, merge=quarantine_changes)
    else:
        tables.publish({CATALOG: repair.catalog}, merge=quarantine_changes)
    return select_outcome_columns(repair.outcomes)


def repair_live_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Run the open jobs, apply the platform's edits, then rerun and close the jobs.

    A rename is preserved if an edit leaves the original filename unchanged. Failed files are not
    retried. Each pass is published separately, and a later run adds one more pass if there are new
    edits or jobs. Returns the catalog with the pass number of each rename still in effect.
    """
    tables = Target(spark, source, target)
    changes = tables.read(CHANGES)
    fingerprint = tables.source.stamp(_SEARCH_INPUTS)
    with scratch_scope():
        hits = (
            None
            if _PASSES in tables.marks
            else _run_initial_pass(tables, changes, options)
        )
        version, tables = tables.version, tables.reopened()
        # List the queue's files before comparing fingerprints so that no new job is missed.
        queue = tables.read(QUEUE)
        inputs_unchanged = (
            tables.version == version
            and tables.source.stamp(_SEARCH_INPUTS) == fingerprint
        )
        _run_final_pass(
            tables, queue, changes, hits if inputs_unchanged else None, options
        )

    files = tables.read(CATALOG)
    repair_passes = tables.read(LIVE_OUTCOMES).select(*FILE_KEY, "repaired_in").dropna()
    maybe_renamed, other_files = split_by_bloom_filter(files, repair_passes, FILE_KEY)
    maybe_renamed = maybe_renamed.join(
        broadcast_if_small(repair_passes, beside=files), FILE_KEY, "left"
    )
    return maybe_renamed.unionByName(other_files, allowMissingColumns=True)


def _run_initial_pass(
    tables: Target, changes: DataFrame, options: RepairOptions
) -> DataFrame:
    """Run the open jobs against the unedited catalog and return their materialized hits."""
    jobs = filter_open_jobs(tables.read(QUEUE))
    previous_outcomes = tables.read_or_empty(LIVE_OUTCOMES)
    # Not materialized, so Spark knows the DataFrame is empty and optimizes away joins with it.
    edits = _get_new_edits(tables, changes.limit(0), previous_outcomes)
    hits = resolve_searches(tables, jobs)
    _run_pass(tables, tables.read(CATALOG), hits, edits, previous_outcomes, options)
    return hits


def _run_final_pass(
    tables: Target,
    queue: DataFrame,
    changes: DataFrame,
    previous_hits: DataFrame | None,
    options: RepairOptions,
) -> None:
    """Apply new edits, run the open jobs against the updated catalog, and close them.

    ``previous_hits`` holds the hits of the pass that just ran, if ``_SEARCH_INPUTS`` are unchanged.
    """
    jobs = filter_open_jobs(queue)
    previous_outcomes = tables.read_or_empty(LIVE_OUTCOMES)
    edits = materialize(_get_new_edits(tables, changes, previous_outcomes))
    if tables.marks[_PASSES] > 1:
        if edits.isEmpty() and jobs.isEmpty():
            return
        append_new_files(tables)

    if previous_hits is None:
        files = _apply_edits(tables.read(CATALOG), edits)
        hits = resolve_searches(tables, jobs)
    else:
        # Files matching these hits already have an extension or have failed, unless edited since.
        files = filter_eligible_files(
            delete_where(edits, F.col(DELETE_FLAG)), options.images_only
        )
        hits = materialize(split_by_bloom_filter(previous_hits, files, DOCUMENT_KEY)[0])
    _run_pass(tables, files, hits, edits, previous_outcomes, options)


@scratch_scope()
def _run_pass(
    tables: Target,
    files: DataFrame,
    hits: DataFrame,
    edits: DataFrame,
    earlier: DataFrame,
    options: RepairOptions,
) -> None:
    """Repair the candidates in ``files`` and publish their outcomes along with the edits."""
    queue = tables.read(QUEUE)
    pass_number = tables.marks.get(_PASSES, 0) + 1
    jobs = filter_open_jobs(queue)
    close_jobs = pass_number > 1
    candidates = find_candidates(files, hits, options.images_only)
    pending_files = candidates.join(
        earlier.where(F.col("error").isNotNull()), FILE_KEY, "left_anti"
    )
    pending_files = materialize(
        pending_files.select(*FILE_KEY, "document_id", "filename", "location")
    )
    if (store := read_store(tables, options)) is not None:
        store, _ = split_by_bloom_filter(store, pending_files, ["location"])
    outcomes = materialize(evaluate_files(pending_files, store, options))

    def apply_edits_and_renames(catalog: DataFrame) -> DataFrame:
        return apply_renames(_apply_edits(catalog, edits), plan_renames(outcomes))

    new_outcomes = select_outcome_columns(outcomes).withColumn(
        "repaired_in", F.when(F.isnull("error"), pass_number)
    )
    retractions = edits.where("undoes_rename").select(
        *FILE_KEY, F.lit(True).alias(DELETE_FLAG)
    )
    changed_keys = edits.select(*FILE_KEY).union(outcomes.select(*FILE_KEY))
    job_keys = broadcast_or_shuffle(jobs.select(*JOB))
    _, worklist = tables.read_apart(WORKLIST, _FAILURES)
    job_items, _ = split_by_jobs(worklist.distinct(), job_keys)
    remaining = apply_repair_outcomes(job_items, outcomes, hits, jobs)
    worklist_rewrite = build_worklist_rewrite(
        tables, job_keys, remaining.ordinary, remaining.bulk
    )
    tables.publish(
        {QUEUE: queue.where(has_status(JobStatus.ERROR))} if close_jobs else None,
        rewrite={
            CATALOG: Rewrite(
                apply_edits_and_renames,
                F.lit(True),
                tables.touched(CATALOG, changed_keys),
                keys=changed_keys,
            ),
            WORKLIST: replace(worklist_rewrite, label=_FAILURES),
        },
        merge={
            LIVE_OUTCOMES: new_outcomes.unionByName(
                retractions, allowMissingColumns=True
            ),
            LIVE_EDITS: edits.select(LIVE_EDITS.columns),
        },
        marks={_PASSES: pass_number},
    )


def _apply_edits(files: DataFrame, edits: DataFrame) -> DataFrame:
    return upsert(files, edits.select(*CATALOG.columns, DELETE_FLAG), FILE_KEY)


def _get_new_edits(tables: Target, changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return each file's latest change if not yet applied, preserving renames that remain valid."""
    change_order = F.struct(*CHANGE_ORDER)
    watermark = F.col("handled")
    file_watermarks = tables.read_or_empty(LIVE_EDITS).select(
        *FILE_KEY, change_order.alias("handled")
    )
    edits = winning_changes(changes).join(file_watermarks, FILE_KEY, "left")
    edits = edits.where(watermark.isNull() | (change_order > watermark))
    edits = edits.join(earlier.where(F.col("error").isNull()), FILE_KEY, "left")

    was_renamed = F.col("new_filename").isNotNull()
    keeps_rename = (
        was_renamed & ~is_delete() & F.col("filename").eqNullSafe(F.col("old_filename"))
    )
    filename = F.when(keeps_rename, F.col("new_filename")).otherwise(F.col("filename"))
    derived_columns = {
        "filename": filename,
        DELETE_FLAG: is_delete(),
        "undoes_rename": was_renamed & ~keeps_rename,
    }
    edits = edits.withColumns(derived_columns)
    return edits.select(*CATALOG.columns, *CHANGE_ORDER, DELETE_FLAG, "undoes_rename")
