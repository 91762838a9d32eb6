"""Streaming aggregates to monitor loads and jobs. Micro-batches write only affected workspaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dotmend.reports.catalog import count_daily_arrivals
from dotmend.reports.logs import summarize_job_progress
from dotmend.schema import (
    CATALOG,
    DATE,
    INT,
    JOB,
    LONG,
    REPORTS,
    TIME,
    WORKSPACE_KEY,
    Table,
    columns,
)
from dotmend.sources.warehouse import Target
from dotmend.streaming.steps import (
    AVAILABLE_NOW,
    TriggerConfig,
    MicroBatch,
    publish_micro_batches,
)

DAILY_ARRIVALS = Table(
    "daily_arrivals",
    columns(
        workspace_id=LONG, added_day=DATE, n_files=LONG, n_images=LONG, n_dotless=LONG
    ),
    key=[*WORKSPACE_KEY, "added_day"],
    by_workspace=True,
)

JOB_PROGRESS = Table(
    "job_progress",
    columns(
        workspace_id=LONG,
        job_id=LONG,
        n_calls=LONG,
        n_errors=LONG,
        n_files=LONG,
        last_status=INT,
        last_worker_id=LONG,
        last_report_at=TIME,
    ),
    key=JOB,
    by_workspace=True,
)


def start_daily_arrivals(
    target: Target, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain daily counts of new catalog rows. Late rows count toward their event date."""
    counts_df = count_daily_arrivals(target.stream(CATALOG, pace.files_per_step))
    return _start_aggregate_stream(DAILY_ARRIVALS, counts_df, target, pace)


def stream_daily_arrivals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count incoming extensionless images per day to detect faulty loads early."""
    tables = Target(spark, source, target)
    start_daily_arrivals(tables, pace).awaitTermination()
    return tables.reopened().read_or_empty(DAILY_ARRIVALS)


def start_job_progress(
    target: Target, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Track progress per job. Each report is counted once, even if late or redelivered."""
    progress_df = summarize_job_progress(target.stream(REPORTS, pace.files_per_step))
    return _start_aggregate_stream(JOB_PROGRESS, progress_df, target, pace)


def stream_job_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the job progress table from the stream of worker reports and return it."""
    tables = Target(spark, source, target)
    start_job_progress(tables, pace).awaitTermination()
    return tables.reopened().read_or_empty(JOB_PROGRESS)


def _start_aggregate_stream(
    table: Table, aggregate_df: DataFrame, target: Target, pace: TriggerConfig
) -> StreamingQuery:
    def process_batch(batch: MicroBatch) -> None:
        batch.publish(merge={table: batch.rows})

    return publish_micro_batches(
        table.name, aggregate_df, target, process_batch, pace, output_mode="update"
    )
