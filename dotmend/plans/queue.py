"""Queue maintenance jobs: submission, worker status updates, completion and purging."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.functions.rows import is_open
from dotmend.operators.keyed import get_rows_to_insert, insert_if_absent
from dotmend.operators.queue import (
    apply_reports,
    flag_existing,
    purge_completed,
    requested_jobs,
    settle_jobs,
)
from dotmend.operators.renames import repair_catalog
from dotmend.operators.selection import filter_hits_by_jobs
from dotmend.operators.worklist import filter_pending_items
from dotmend.options import DEFAULTS, RepairOptions
from dotmend.plans.common import publish_repair, read_hits, read_store
from dotmend.reports.preview import summarize_outcomes_by_job
from dotmend.schema import (
    CATALOG,
    JOB,
    QUEUE,
    REPORTS,
    REQUEST_ORDER,
    REQUESTS,
    WORKLIST,
    Table,
)
from dotmend.sources.warehouse import Target, Warehouse

# Default UTC timestamp for backfilled jobs.
BACKFILL_TIME = datetime(2025, 8, 1)

# Jobs accepted by the latest run of submit_and_repair.
ACCEPTED_JOBS = Table("accepted_jobs", QUEUE.schema)


def check_can_submit(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each request's job can be submitted or is already in the queue."""
    tables = Warehouse(spark, source)
    requests = tables.read(REQUESTS).select("request_id", *JOB).distinct()
    return flag_existing(requests, tables.read(QUEUE))


def submit_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Enqueue requested jobs that are not already queued, and return the queue.

    Each job uses the search from its earliest request. New jobs are timestamped with ``now``,
    which defaults to the current UTC time.
    """
    tables = Target(spark, source, target)
    requested = requested_jobs(tables.read(REQUESTS), now)
    queue = tables.read_or_empty(QUEUE)
    tables.publish({QUEUE: insert_if_absent(queue, requested, JOB, REQUEST_ORDER)})
    return tables.read(QUEUE)


def backfill_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = BACKFILL_TIME,
) -> DataFrame:
    """Submit a stored request log with a fixed timestamp, so the queue is reproducible."""
    return submit_jobs(spark, source, target, now)


def submit_and_repair(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    now: datetime | None = None,
) -> DataFrame:
    """Submit requested jobs, repair the catalog, and return an outcome summary per new job.

    Completed jobs are purged first so their keys can be reused. Accepted jobs are published
    before they run, so the next run can resume them after an interruption.
    """
    tables = Target(spark, source, target)
    files = tables.read(CATALOG)
    hits = read_hits(tables)
    store = read_store(tables, options)
    if not tables.marks.get("accepted_jobs_unfinished"):
        queue = purge_completed(tables.read_or_empty(QUEUE))
        requested = requested_jobs(tables.read(REQUESTS), now)
        accepted = get_rows_to_insert(queue, requested, JOB, REQUEST_ORDER)
        tables.publish(
            {QUEUE: queue.unionByName(accepted), ACCEPTED_JOBS: accepted},
            marks={"accepted_jobs_unfinished": True},
        )

    jobs = tables.read(ACCEPTED_JOBS)
    hits = filter_hits_by_jobs(hits, jobs)
    repair = repair_catalog(files, hits, store, options)
    remaining_jobs = tables.read(QUEUE).join(jobs, JOB, "left_anti")
    publish_repair(
        tables, repair, {QUEUE: remaining_jobs}, accepted_jobs_unfinished=False
    )
    return summarize_outcomes_by_job(jobs, hits, repair.outcomes)


def apply_status_reports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update each job to the latest status reported by its owner, and return the queue."""
    tables = Target(spark, source, target)
    tables.publish({QUEUE: apply_reports(tables.read(QUEUE), tables.read(REPORTS))})
    return tables.read(QUEUE)


def close_finished_jobs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Complete claimed jobs with no pending items, purge all completed jobs, and return the queue."""
    tables = Target(spark, source, target)
    is_claimed = is_open() & F.col("owner_id").isNotNull()
    updated_queue = settle_jobs(
        tables.read(QUEUE),
        filter_pending_items(tables.read(WORKLIST)),
        among=is_claimed,
    )
    tables.publish({QUEUE: purge_completed(updated_queue)})
    return tables.read(QUEUE)
