"""Worklist-based repair jobs for incremental rollouts and for resuming interrupted runs.

Each job accepts a ``scope`` of workspaces or individual jobs. Items of jobs outside the scope are
left unchanged, and the partitions of other workspaces are neither read nor written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.functions.rows import has_status, is_extensionless, is_open
from dotmend.operators import worklist as items
from dotmend.operators.joins import (
    SplitJoinResult,
    broadcast_if_small,
    semi_join,
    anti_join,
    prefiltered_lookup_join,
)
from dotmend.operators.keyed import delete_where, earliest_per_key
from dotmend.operators.queue import purge_completed, settle_jobs
from dotmend.operators.renames import (
    evaluate_files,
    plan_renames,
    build_quarantine_changes,
    repair_catalog,
)
from dotmend.operators.selection import (
    ALL_JOBS,
    JobScope,
    filter_status,
    filter_open_jobs,
)
from dotmend.options import BATCH_SIZE, DEFAULTS, RepairOptions
from dotmend.plans.common import (
    append_new_files,
    select_outcome_columns,
    read_hits,
    read_store,
    read_worklist,
    build_catalog_rewrite,
    build_worklist_rewrite,
    resolve_searches,
)
from dotmend.schema import (
    CATALOG,
    FILE_KEY,
    INT,
    ITEM_KEY,
    JOB,
    LONG,
    QUARANTINE,
    QUEUE,
    WORKLIST,
    WORKSPACE_KEY,
    FileStatus,
    JobStatus,
    Table,
    columns,
)
from dotmend.sources.scratch import materialize, scratch_scope
from dotmend.sources.warehouse import Rewrite, Target

PILOT_BATCH_SIZE = 10

DRAIN_LOG = Table(
    "drain_log",
    columns(
        workspace_id=LONG,
        job_id=LONG,
        round_no=INT,
        n_renamed=LONG,
        n_failed=LONG,
        n_pending=LONG,
        status=INT,
    ),
)

# Items purged from the worklist by the most recent repair step.
LAST_APPLIED = Table("last_applied_items", WORKLIST.schema)

# Records which resumed job renamed each file. Retained after the worklist is purged.
RESUMED_RENAMES = Table(
    "resumed_renames",
    columns(workspace_id=LONG, file_id=LONG, applied_job_id=LONG),
    key=FILE_KEY,
    by_workspace=True,
)


def populate_worklist(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Add each open job's unstaged candidates to the worklist and return the worklist."""
    tables = Target(spark, source, target)
    workspaces = scope.workspace_ids
    append_new_files(tables, workspaces)
    files = tables.read(CATALOG, workspaces)
    hits = read_hits(tables, workspaces)
    staged = tables.read_or_empty(WORKLIST, workspaces)
    new_items = items.find_unstaged_items(
        staged, files, hits, _read_open_jobs(tables, scope), options.images_only
    )
    if tables.holds(WORKLIST):
        tables.publish(append={WORKLIST: new_items})
    else:
        initial_worklist = read_worklist(tables, scope, required=False).unionByName(
            new_items
        )
        tables.publish(
            rewrite={WORKLIST: _build_scope_rewrite(scope, initial_worklist)}
        )
    return tables.read(WORKLIST, workspaces)


def claim_next_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_size: int = BATCH_SIZE,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Mark each job's next batch of pending files (lowest IDs first) as ``TAKEN`` and return it."""
    tables = Target(spark, source, target)
    worklist = read_worklist(tables, scope)
    batch = materialize(items.plan_next_batch(worklist, batch_size))
    tables.publish(
        rewrite={
            WORKLIST: _build_scope_rewrite(scope, items.mark_batch(worklist, batch))
        }
    )
    claimed_items = items.fetch_batch(worklist, batch).withColumn(
        "status", F.lit(FileStatus.TAKEN)
    )
    return claimed_items.drop("error")


def record_batch_results(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Compute new filenames for claimed files, quarantine failures, and return the worklist."""
    tables = Target(spark, source, target)
    worklist = read_worklist(tables, scope)
    is_claimed = has_status(FileStatus.TAKEN)
    results = items.process_items(
        worklist.where(is_claimed), read_store(tables, options), options
    )
    updated_worklist = delete_where(worklist, is_claimed).unionByName(results)
    tables.publish(rewrite={WORKLIST: _build_scope_rewrite(scope, updated_worklist)})
    return tables.read(WORKLIST, scope.workspace_ids)


def commit_ready_renames(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Apply all ready renames to the catalog, purge their items, and return the catalog.

    This overwrites filenames that were edited after staging. Use ``commit_unchanged_renames`` to
    preserve those edits.
    """
    tables = Target(spark, source, target)
    worklist = tables.read(WORKLIST, scope.workspace_ids).where(scope.covers())
    is_done = has_status(FileStatus.READY, FileStatus.APPLIED)
    tables.publish(
        rewrite={
            WORKLIST: _build_scope_rewrite(
                scope, delete_where(worklist, is_done).distinct()
            ),
            CATALOG: build_catalog_rewrite(tables, items.get_ready_renames(worklist)),
        }
    )
    return tables.read(CATALOG, scope.workspace_ids)


def commit_unchanged_renames(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Commit ready renames only for files unchanged since staging, to avoid lost updates.

    Returns each ready item with its outcome. Items that are ``applied``, or ``superseded`` by a
    higher job ID, are purged. Items that are ``already_applied`` (e.g. a worker stopped between its
    two writes) are marked as applied and left for the next purge. Items whose file was ``deleted``,
    ``renamed`` or ``moved`` revert to their staged name and are quarantined for
    ``retry_quarantined``.
    """
    tables = Target(spark, source, target)
    files = tables.read(CATALOG, scope.workspace_ids)
    worklist = read_worklist(tables, scope)
    ready_items = items.compare_with_catalog(
        filter_status(worklist, include=[FileStatus.READY]), files
    )
    finding = F.col("finding")
    is_already_applied = (finding == "renamed") & F.col("catalog_name").eqNullSafe(
        F.col("filename")
    )
    ready_items = materialize(
        ready_items.withColumn(
            "finding", F.when(is_already_applied, "already_applied").otherwise(finding)
        )
    )
    renames = items.get_ready_renames(ready_items.where(finding.isNull()))
    already_applied = ready_items.where(finding == "already_applied").withColumn(
        "status", F.lit(FileStatus.APPLIED)
    )
    conflicts = ready_items.where(finding != "already_applied").withColumns(
        {
            "filename": F.col("staged_name"),
            "status": F.lit(FileStatus.QUARANTINED),
            "error": finding,
        }
    )
    remaining = filter_status(worklist, exclude=[FileStatus.READY, FileStatus.APPLIED])
    remaining = remaining.unionByName(
        already_applied.unionByName(conflicts).select(WORKLIST.columns)
    )
    tables.publish(
        rewrite={
            WORKLIST: _build_scope_rewrite(scope, remaining),
            CATALOG: build_catalog_rewrite(tables, renames),
        }
    )

    results = ready_items.join(
        renames.select(*ITEM_KEY, F.lit("applied").alias("won")), ITEM_KEY, "left"
    )
    outcome = F.coalesce("finding", "won", F.lit("superseded")).alias("outcome")
    return results.select(*ITEM_KEY, "filename", outcome)


def purge_worklist(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Remove applied items and duplicates, and return the worklist."""
    tables = Target(spark, source, target)
    remaining = delete_where(
        read_worklist(tables, scope), has_status(FileStatus.APPLIED)
    )
    tables.publish(rewrite={WORKLIST: _build_scope_rewrite(scope, remaining)})
    return tables.read(WORKLIST, scope.workspace_ids)


def run_repair_step(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    batch_size: int = BATCH_SIZE,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Advance every open job by one batch: stage, claim, compute filenames, apply and purge.

    Each step reads the current files and searches. A job with nothing left to claim is complete and
    is removed from the queue. Returns the open jobs' items as of just before the purge. Call again
    with the same target to run the next step.
    """
    tables = Target(spark, source, target)
    workspaces = scope.workspace_ids
    append_new_files(tables, workspaces)
    files = tables.read(CATALOG, workspaces)
    jobs = _read_open_jobs(tables, scope)
    job_items, _ = items.split_by_jobs(
        read_worklist(tables, scope, required=False), jobs
    )
    with scratch_scope():
        hits = resolve_searches(tables, jobs, workspaces)
        staged = items.populate_worklist(
            job_items, files, hits, jobs, options.images_only
        )
        step = items.repair_batch(
            staged, read_store(tables, options), batch_size, options
        )
        queue = settle_jobs(
            tables.read(QUEUE), step.jobs, among=is_open() & scope.covers()
        )
        worklist_rewrite = build_worklist_rewrite(
            tables, jobs, step.remaining.ordinary, step.remaining.bulk
        )
        tables.publish(
            {QUEUE: purge_completed(queue, scope), LAST_APPLIED: step.applied},
            rewrite={
                WORKLIST: worklist_rewrite,
                CATALOG: build_catalog_rewrite(tables, step.renames),
            },
        )
    # All bulk rows belong to these jobs, so they can skip the join and its shuffle.
    bulk_items, other_items = tables.read_apart(
        WORKLIST, worklist_rewrite.label, workspaces
    )
    remaining = SplitJoinResult(semi_join(other_items, jobs, JOB), bulk_items)
    return remaining.rows.unionByName(tables.read(LAST_APPLIED))


def pilot_repair(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    batch_size: int = PILOT_BATCH_SIZE,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Repair the first few pending files of each job for review before a full run.

    Returns each file's outcome, whether it was applied to the catalog, and the number of files
    still pending for its job.
    """
    tables = Target(spark, source, target)
    files = tables.read(CATALOG, scope.workspace_ids)
    worklist = read_worklist(tables, scope)
    batch = materialize(items.plan_next_batch(worklist, batch_size))
    claimed_items = items.fetch_batch(worklist, batch)
    results = materialize(
        items.process_items(claimed_items, read_store(tables, options), options)
    )
    is_ready = has_status(FileStatus.READY)
    remaining = items.record_results(worklist, batch, results.where(~is_ready))
    tables.publish(
        rewrite={
            WORKLIST: _build_scope_rewrite(scope, remaining),
            CATALOG: build_catalog_rewrite(tables, items.get_ready_renames(results)),
        }
    )

    remaining_count = F.greatest(F.count("*") - batch_size, F.lit(0)).alias("n_left")
    backlog = items.filter_pending_items(worklist).groupBy(*JOB).agg(remaining_count)
    checked = prefiltered_lookup_join(
        results, files.select(*FILE_KEY, F.lit(True).alias("exists")), FILE_KEY
    )
    return checked.join(backlog, JOB).select(
        *ITEM_KEY,
        F.when(is_ready, F.col("filename")).alias("new_filename"),
        "error",
        (is_ready & F.col("exists").isNotNull()).alias("applied"),
        "n_left",
    )


def drain_job_queue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    batch_size: int = BATCH_SIZE,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Run every open job to completion and return a log with one row per job and batch.

    Each file is read and renamed once, even if several jobs select it, so the resulting catalog
    does not depend on the batch size. Failed files stay in the worklist of every job that selected
    them, and the jobs are removed from the queue. Each run appends to the log. A run with no jobs
    to process or purge is a no-op.
    """
    tables = Target(spark, source, target)
    workspaces = scope.workspace_ids
    queue = tables.read(QUEUE)
    should_dequeue = scope.covers() & ~has_status(JobStatus.ERROR)
    if tables.holds(DRAIN_LOG) and queue.where(should_dequeue).isEmpty():
        return tables.read(DRAIN_LOG)
    append_new_files(tables, workspaces)
    files = tables.read(CATALOG, workspaces)
    jobs = _read_open_jobs(tables, scope)
    job_items, _ = items.split_by_jobs(
        read_worklist(tables, scope, required=False), jobs
    )
    with scratch_scope():
        hits = resolve_searches(tables, jobs, workspaces)
        repair = repair_catalog(files, hits, read_store(tables, options), options)
        remaining = items.apply_repair_outcomes(job_items, repair.outcomes, hits, jobs)
        tables.publish(
            {QUEUE: delete_where(queue, should_dequeue)},
            append={
                DRAIN_LOG: items.build_batch_log(
                    repair.outcomes, hits, jobs, batch_size
                )
            },
            rewrite={
                WORKLIST: build_worklist_rewrite(
                    tables, jobs, remaining.ordinary, remaining.bulk
                ),
                CATALOG: build_catalog_rewrite(
                    tables, plan_renames(repair.outcomes), repair.among
                ),
            },
        )
    return tables.read(DRAIN_LOG)


def run_chosen_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    scope: JobScope | None = None,
) -> DataFrame:
    """Run the open jobs in scope from staging to purge, defaulting to the oldest per workspace.

    Existing items are processed as staged, and filenames that are already computed do not get a
    second extension. Returns every filename with the job that renamed it in this run, if any.
    """
    tables = Target(spark, source, target)
    jobs = _read_open_jobs(tables, scope or ALL_JOBS)
    if scope is None:
        scope = ALL_JOBS
        jobs = materialize(
            earliest_per_key(jobs, WORKSPACE_KEY, ["created_on", "job_id"])
        )
    workspaces = scope.workspace_ids
    append_new_files(tables, workspaces)
    files = tables.read(CATALOG, workspaces)
    hits = resolve_searches(tables, jobs, workspaces)
    job_items, _ = items.split_by_jobs(
        read_worklist(tables, scope, required=False), jobs
    )
    staged = items.populate_worklist(job_items, files, hits, jobs, options.images_only)
    renames, remaining = _process_unfinished_items(tables, staged.items, options)
    tables.publish(
        {QUEUE: anti_join(tables.read(QUEUE), jobs, JOB)},
        rewrite={
            WORKLIST: build_worklist_rewrite(tables, jobs, remaining),
            CATALOG: build_catalog_rewrite(tables, renames),
        },
    )
    return _read_published_names(tables, scope, renames.drop("new_filename"))


def resume_interrupted_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Finish open jobs from their persisted worklists, including batches abandoned by a worker.

    No new items are staged, and filenames that are already computed do not get a second extension.
    Returns every filename with the job that renamed it, if any. Rerunning returns the same result.
    """
    tables = Target(spark, source, target)
    jobs = _read_open_jobs(tables, scope)
    job_items, _ = items.split_by_jobs(read_worklist(tables, scope), jobs)
    renames, remaining = _process_unfinished_items(tables, job_items, options)
    tables.publish(
        rewrite={
            WORKLIST: build_worklist_rewrite(tables, jobs, remaining),
            CATALOG: build_catalog_rewrite(tables, renames),
        },
        merge={RESUMED_RENAMES: renames.select(RESUMED_RENAMES.columns)},
    )
    return _read_published_names(tables, scope, tables.read(RESUMED_RENAMES))


def retry_quarantined(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Retry quarantined items after storage or filename fixes, and return their outcomes.

    Only items that fail again stay in the worklist, with an updated error.
    """
    tables = Target(spark, source, target)
    files = tables.read(CATALOG, scope.workspace_ids)
    worklist = read_worklist(tables, scope)
    retried = items.recheck_quarantined(
        worklist, files, read_store(tables, options), options
    )
    retried = materialize(retried)

    renames = retried.select(*FILE_KEY, "new_filename").dropna().distinct()
    is_quarantined = has_status(FileStatus.QUARANTINED)
    errors = retried.select(*ITEM_KEY, "error").dropna()
    failed_again = worklist.where(is_quarantined).drop("error").join(errors, ITEM_KEY)
    remaining = delete_where(worklist, is_quarantined).unionByName(failed_again)
    tables.publish(
        rewrite={
            WORKLIST: _build_scope_rewrite(scope, remaining),
            CATALOG: build_catalog_rewrite(tables, renames, among=is_extensionless()),
        }
    )
    return retried.drop("error")


def repair_stranded_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Repair files left unfinished by closed or purged jobs, and delete the orphaned items.

    Skips files that now have an extension or are also unfinished in an open job. The rest are
    evaluated using their current catalog filename and location. Returns their outcomes.
    """
    tables = Target(spark, source, target)
    workspaces = scope.workspace_ids
    worklist = read_worklist(tables, JobScope(workspaces))
    is_unfinished = has_status(*FileStatus.UNFINISHED)
    active_items, inactive_items = items.split_by_jobs(
        worklist, filter_open_jobs(tables.read(QUEUE))
    )
    orphan_keys = (
        inactive_items.where(is_unfinished & scope.covers())
        .select(*FILE_KEY)
        .distinct()
    )
    orphan_keys = orphan_keys.join(
        active_items.where(is_unfinished).select(*FILE_KEY).distinct(),
        FILE_KEY,
        "left_anti",
    )
    extensionless = tables.read(CATALOG, workspaces).where(is_extensionless())
    extensionless = extensionless.select(*FILE_KEY, "filename", "location")
    candidates = extensionless.join(
        broadcast_if_small(materialize(orphan_keys), beside=extensionless), FILE_KEY
    )

    outcomes = materialize(
        evaluate_files(candidates, read_store(tables, options), options)
    )
    remaining = active_items.unionByName(
        delete_where(inactive_items, is_unfinished)
    ).where(scope.covers())
    tables.publish(
        rewrite={
            WORKLIST: _build_scope_rewrite(scope, remaining),
            CATALOG: build_catalog_rewrite(
                tables, plan_renames(outcomes), among=is_extensionless()
            ),
        },
        merge={QUARANTINE: build_quarantine_changes(outcomes)},
    )
    return select_outcome_columns(outcomes)


def rollback_renames(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scope: JobScope = ALL_JOBS,
) -> DataFrame:
    """Roll back the renames still recorded in the worklist, skipping filenames edited since.

    Returns every filename and whether it was restored.
    """
    tables = Target(spark, source, target)
    workspaces = scope.workspace_ids
    worklist = tables.read(WORKLIST, workspaces).where(scope.covers())
    renames = materialize(
        items.get_rollback_renames(tables.read(CATALOG, workspaces), worklist)
    )
    tables.publish(rewrite={CATALOG: build_catalog_rewrite(tables, renames)})
    restored = renames.select(*FILE_KEY, F.lit(True).alias("restored"))
    return _read_published_names(tables, scope, restored).fillna({"restored": False})


def _read_open_jobs(tables: Target, scope: JobScope) -> DataFrame:
    return filter_open_jobs(tables.read(QUEUE)).where(scope.covers())


def _process_unfinished_items(
    tables: Target, job_items: DataFrame, options: RepairOptions
) -> tuple[DataFrame, DataFrame]:
    """Process unfinished items and return the renames to apply and the items left after purging."""
    is_unprocessed = has_status(FileStatus.PENDING, FileStatus.TAKEN)
    results = items.process_items(
        job_items.where(is_unprocessed), read_store(tables, options), options
    )
    job_items = delete_where(job_items, is_unprocessed).unionByName(
        materialize(results)
    )
    renames = items.get_ready_renames(job_items).withColumnRenamed(
        "job_id", "applied_job_id"
    )
    return materialize(renames), filter_status(
        job_items, exclude=[FileStatus.READY, FileStatus.APPLIED]
    )


def _build_scope_rewrite(scope: JobScope, worklist: DataFrame) -> Rewrite:
    """Build a rewrite that replaces the items in ``scope`` with ``worklist``."""
    return Rewrite(lambda _: worklist, scope.covers(), scope.workspace_ids)


def _read_published_names(
    tables: Target, scope: JobScope, notes: DataFrame
) -> DataFrame:
    """Return every current filename, left-joined with the per-file columns in ``notes``."""
    filenames = tables.read(CATALOG, scope.workspace_ids).select(*FILE_KEY, "filename")
    return filenames.join(broadcast_if_small(notes, beside=filenames), FILE_KEY, "left")
