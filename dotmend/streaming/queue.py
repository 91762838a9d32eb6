"""Submit jobs from a stream of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dotmend.operators.keyed import get_rows_to_insert
from dotmend.operators.queue import purge_completed, requested_jobs
from dotmend.schema import JOB, LONG, QUEUE, REQUESTS, Table, columns
from dotmend.sources.warehouse import Target
from dotmend.streaming.steps import (
    AVAILABLE_NOW,
    TriggerConfig,
    MicroBatch,
    publish_micro_batches,
)

SEEN_REQUESTS = Table("seen_requests", columns(request_id=LONG))

_REQUEST_KEY = ["request_id"]


def start_submit_jobs(
    target: Target, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Enqueue a job for the first request of each job key that is not already queued.

    Each micro-batch is checked against the current queue, so a key that has since been purged is
    accepted again. Redelivered requests are deduplicated.

    Arrival order is by request id within a micro-batch and by file modification time across them.
    Read a copied log, whose modification times are unreliable, with ``files_per_step=None``.
    """

    def process_batch(batch: MicroBatch) -> None:
        seen_df = batch.related(SEEN_REQUESTS, _REQUEST_KEY)
        new_requests_df = batch.rows.distinct().join(seen_df, _REQUEST_KEY, "left_anti")
        jobs_df = requested_jobs(new_requests_df, now=F.col("requested_at"))
        accepted_df = get_rows_to_insert(
            batch.related(QUEUE, JOB), jobs_df, JOB, order_by=_REQUEST_KEY
        )
        batch.publish(
            append={
                QUEUE: accepted_df,
                SEEN_REQUESTS: new_requests_df.select(*_REQUEST_KEY),
            }
        )

    requests_df = target.stream(REQUESTS, pace.files_per_step)
    return publish_micro_batches(
        "submit_jobs", requests_df, target, process_batch, pace
    )


def stream_submit_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Add jobs to the queue as requests arrive, and return the queue.

    A new target is initialized from the source's queue, excluding completed jobs.
    """
    tables = Target(spark, source, target)
    if not tables.holds(QUEUE):
        tables.publish({QUEUE: purge_completed(tables.read_or_empty(QUEUE))})
    start_submit_jobs(tables, pace).awaitTermination()
    return tables.reopened().read(QUEUE)
