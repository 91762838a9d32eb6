"""Job history reconstructed from request and worker logs, since the queue purges completed jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotmend.functions.clock import seconds_between
from dotmend.functions.rows import has_status, is_productive, is_job_report
from dotmend.operators.ordered import (
    OrderedGroups,
    exact_median,
    max_before,
    min_after,
    sum_before,
)
from dotmend.schema import JOB, REPORT_ORDER, JobStatus

# On timestamp ties, reports sort before requests, so a completion frees the job key for the request.
_TIMELINE_ORDER = ["at", "is_request", "id"]


def _build_timeline(reports: DataFrame, requests: DataFrame) -> OrderedGroups:
    """Union both logs into one ordered, deduplicated event sequence per job."""
    events = reports.withColumn("is_request", F.lit(False)).unionByName(
        requests.withColumn("is_request", F.lit(True)), allowMissingColumns=True
    )
    return OrderedGroups.of(events.distinct(), JOB, _TIMELINE_ORDER)


def reconstruct_job_runs(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per job run, from its originating request to its completion report.

    The originating request is the first one after the previous run. If that request is later than
    the run's first report, ``submitted_at`` is null.
    """
    event_time = F.col("at")
    is_call = ~F.col("is_request")
    calls = reports.where(is_job_report()).select(
        *JOB,
        F.col("reported_at").alias("at"),
        F.col("report_id").alias("id"),
        has_status(JobStatus.COMPLETE).alias("completes"),
        F.col("error_text").isNotNull().alias("failed"),
    )
    request_time = F.when(F.col("is_request"), event_time)
    events = _build_timeline(
        calls, requests.select(*JOB, F.col("requested_at").alias("at"))
    ).scan(
        finished_runs=sum_before(F.col("completes")),
        next_request=min_after(request_time),
    )
    runs = events.rows.groupBy(
        *JOB, (F.col("finished_runs") + 1).cast("int").alias("run_no")
    ).agg(
        F.min(F.least(request_time, "next_request")).alias("requested_at"),
        F.min(F.when(is_call, event_time)).alias("first_report_at"),
        F.max(F.when(F.col("completes"), event_time)).alias("completed_at"),
        F.count_if(is_call).alias("n_calls"),
        F.count_if("failed").alias("n_errors"),
    )
    submitted_at = F.when(
        F.col("requested_at") <= F.col("first_report_at"), F.col("requested_at")
    )
    turnaround = seconds_between(submitted_at, F.col("completed_at"))
    return runs.where(F.col("n_calls") > 0).select(
        *JOB,
        "run_no",
        submitted_at.alias("submitted_at"),
        "first_report_at",
        "completed_at",
        "n_calls",
        "n_errors",
        turnaround.cast("double").alias("turnaround_seconds"),
    )


def classify_requests(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Flag requests that started a job, and link the rest to the queued job's originating request."""
    completions = reports.where(is_job_report() & has_status(JobStatus.COMPLETE))
    request_events = requests.select(
        *JOB,
        F.col("requested_at").alias("at"),
        F.col("request_id").alias("id"),
        "search_id",
    )
    # The job key is available unless the immediately preceding event is also a request.
    is_accepted = ~F.coalesce("previous.is_request", F.lit(False))
    request = F.struct("at", "id", "search_id")
    classified = (
        _build_timeline(
            completions.select(*JOB, F.col("reported_at").alias("at")), request_events
        )
        .scan(previous=max_before(F.struct(*_TIMELINE_ORDER)))
        .where(F.col("is_request"))
        .scan(last_accepted=max_before(F.when(is_accepted, request)))
    )
    originating_request = F.when(is_accepted, request).otherwise(F.col("last_accepted"))
    return classified.rows.select(
        F.col("id").alias("request_id"),
        *JOB,
        is_accepted.alias("accepted"),
        originating_request["id"].alias("opened_by"),
        originating_request["search_id"].alias("effective_search_id"),
    )


def summarize_daily_worker_stats(reports: DataFrame) -> DataFrame:
    """Aggregate daily calls, failures and throughput per worker. Throughput uses productive calls only."""
    group_key = ["worker_id", "report_day"]
    calls = reports.select(
        "report_id",
        "worker_id",
        F.col("reported_at").cast("date").alias("report_day"),
        F.col("job_id").isNull().alias("idle"),
        F.col("error_text").isNotNull().alias("failed"),
        F.when(is_productive(), F.col("batch_files")).alias("files"),
        F.when(is_productive(), F.col("elapsed_ms")).alias("ms"),
    ).distinct()
    totals = calls.groupBy(*group_key).agg(
        F.count("*").alias("n_calls"),
        F.count_if("idle").alias("n_idle"),
        F.count_if("failed").alias("n_errors"),
        F.coalesce(F.sum("files"), F.lit(0)).alias("n_files"),
        (F.sum("files") / (F.sum("ms") / 1000)).alias("files_per_second"),
    )
    return totals.join(
        exact_median(calls, group_key, "ms", "median_ms"), group_key, "left"
    )


def summarize_job_progress(reports: DataFrame) -> DataFrame:
    """Aggregate each job's calls, files and latest state across all runs. Supports streaming input."""
    sort_key = F.struct(*REPORT_ORDER)
    calls = reports.where(is_job_report()).withColumn(
        "failed", F.col("error_text").isNotNull()
    )
    repaired_count = F.when(~F.col("failed"), F.col("batch_files"))
    return (
        calls.drop("error_text", "elapsed_ms")
        .dropDuplicates(["report_id"])
        .groupBy(*JOB)
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if("failed").alias("n_errors"),
            F.coalesce(F.sum(repaired_count), F.lit(0)).alias("n_files"),
            F.max_by("status", F.when(F.col("status").isNotNull(), sort_key)).alias(
                "last_status"
            ),
            F.max_by("worker_id", sort_key).alias("last_worker_id"),
            F.max("reported_at").alias("last_report_at"),
        )
    )
