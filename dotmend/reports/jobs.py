"""Status reports for the job queue and the worklist."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.rows import has_status, is_extensionless, is_open
from dotmend.operators.joins import flag_matching, lookup_join, prefiltered_lookup_join
from dotmend.operators.selection import filter_status
from dotmend.operators.worklist import (
    compare_with_catalog,
    assign_batch_numbers,
    filter_pending_items,
)
from dotmend.options import BATCH_SIZE
from dotmend.schema import (
    DOCUMENT_KEY,
    FILE_KEY,
    HIT_KEY,
    ITEM_KEY,
    JOB,
    SEARCH_KEY,
    FileStatus,
    JobStatus,
)

# Grouping column for each aggregation level of the queue depth report.
QUEUE_LEVELS = {"workspace": "workspace_id", "owner": "owner_id", "status": "status"}


def count_rows(
    rows: DataFrame, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Count rows matching each named condition per group, or all rows as ``n_rows`` by default.

    Without grouping columns, always returns one row, with zeros for an empty input.
    """
    conditions = conditions or {"n_rows": F.lit(True)}
    return rows.groupBy(*by).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def compute_queue_depth(queue: DataFrame) -> DataFrame:
    """Count total, open and waiting jobs, overall and by workspace, owner and status."""
    is_waiting = has_status(JobStatus.SUBMITTED)
    conditions = {"n_jobs": F.lit(True), "n_open": is_open(), "n_waiting": is_waiting}
    group_keys = [
        F.struct(
            F.lit(level).alias("level"), F.col(column).cast("long").alias("group_id")
        )
        for level, column in QUEUE_LEVELS.items()
    ]
    exploded = queue.select(F.inline(F.array(*group_keys)), "status")
    overall = count_rows(queue, **conditions).withColumn("level", F.lit("all"))
    by_group = count_rows(exploded, ["level", "group_id"], **conditions)
    return by_group.unionByName(overall, allowMissingColumns=True)


def summarize_job_completion(queue: DataFrame, worklist: DataFrame) -> DataFrame:
    """Count pending, in-flight and failed files per queued job. Jobs with none pending are complete."""
    counts = count_rows(
        worklist.select(*ITEM_KEY, "status").distinct(),
        JOB,
        n_pending=has_status(FileStatus.PENDING),
        n_in_flight=has_status(*FileStatus.IN_FLIGHT),
        n_error=has_status(FileStatus.QUARANTINED),
    )
    status = F.when(F.col("n_pending") > 0, JobStatus.RUNNING).otherwise(
        JobStatus.COMPLETE
    )
    return (
        queue.select(*JOB)
        .join(counts, JOB, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def compute_batch_ranges(
    worklist: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the file ID range and size of each batch of a job's pending files."""
    pending = filter_pending_items(worklist).select(*ITEM_KEY, "location").distinct()
    batched = assign_batch_numbers(pending, batch_size)
    return batched.groupBy(*JOB, "batch_no").agg(
        F.min("file_id").alias("first_file_id"),
        F.max("file_id").alias("last_file_id"),
        F.count("*").alias("n_files"),
        F.count_distinct("location").alias("n_locations"),
    )


def find_stale_items(worklist: DataFrame, files: DataFrame) -> DataFrame:
    """Return unfinished items whose file was ``deleted``, ``renamed`` or ``moved`` after staging."""
    items = (
        filter_status(worklist, include=FileStatus.UNFINISHED).drop("error").distinct()
    )
    stale = compare_with_catalog(items, files).where(F.col("finding").isNotNull())
    return stale.select(*ITEM_KEY, "finding", "staged_name", "catalog_name")


def find_orphaned_items(
    worklist: DataFrame, queue: DataFrame, files: DataFrame
) -> DataFrame:
    """Return unfinished items whose job state is ``complete``, ``error`` or ``purged``.

    Also flags whether the file still lacks an extension and whether an open job has it staged.
    """
    closed_state = F.when(has_status(JobStatus.COMPLETE), "complete").otherwise("error")
    state = F.when(is_open(), "open").otherwise(closed_state)
    unfinished = filter_status(worklist, include=FileStatus.UNFINISHED)
    items = unfinished.select(*ITEM_KEY, "status").distinct()
    items = lookup_join(items, queue.select(*JOB, state.alias("job_state")), JOB)
    items = items.fillna({"job_state": "purged"})

    has_open_job = F.col("job_state") == "open"
    active_items = items.where(has_open_job)
    orphaned = flag_matching(
        items.where(~has_open_job), active_items, FILE_KEY, "staged_elsewhere"
    )
    extensionless = files.where(is_extensionless()).select(
        *FILE_KEY, F.lit(True).alias("needs_repair")
    )
    orphaned = prefiltered_lookup_join(orphaned, extensionless, FILE_KEY).fillna(
        {"needs_repair": False}
    )
    return orphaned.select(
        *ITEM_KEY, "status", "job_state", "needs_repair", "staged_elsewhere"
    )


def audit_search_results(
    queue: DataFrame, hits: DataFrame, searches: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count and validate each job's search results.

    ``finding`` distinguishes missing searches (``no_search``, ``no_hits``), unevaluated searches
    (``stored_criteria``), and results that are ``ok`` or contain ``deleted_documents``.
    """
    by_document = hits.groupBy(*HIT_KEY).agg(
        F.count("*").alias("n"), F.max("fetched_at").alias("at")
    )
    existing_documents = documents.select(*DOCUMENT_KEY, F.lit(True).alias("exists"))
    by_search = (
        lookup_join(by_document, existing_documents, DOCUMENT_KEY)
        .groupBy(*SEARCH_KEY)
        .agg(
            F.sum("n").alias("n_hit_rows"),
            F.count("*").alias("n_documents"),
            F.count_if(F.col("exists").isNull()).alias("n_deleted"),
            F.max("at").alias("last_fetched_at"),
        )
        .join(
            searches.select(*SEARCH_KEY, F.lit(True).alias("stored")),
            SEARCH_KEY,
            "full",
        )
    )
    finding = (
        F.when(F.col("search_id").isNull(), "no_search")
        .when(F.col("n_deleted") > 0, "deleted_documents")
        .when(F.col("n_documents") > 0, "ok")
        .when(F.col("stored"), "stored_criteria")
        .otherwise("no_hits")
    )
    count_columns = ["n_hit_rows", "n_documents", "n_deleted"]
    audited = lookup_join(
        queue.select(*JOB, "search_id"), by_search, SEARCH_KEY
    ).fillna(0, count_columns)
    return audited.select(
        *JOB, *count_columns, "last_fetched_at", finding.alias("finding")
    )
