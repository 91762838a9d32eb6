"""Publish streaming micro-batches to a target with exactly-once semantics."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dotmend.operators.joins import prefilter_by_keys
from dotmend.schema import Table
from dotmend.sources.scratch import materialize, scratch_scope
from dotmend.sources.warehouse import TableFrames, Target

# Maximum retries per micro-batch after a commit conflict with another job on the same target.
MAX_RETRIES = 3


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        files_per_step: Maximum input files per micro-batch, or None for all available files.
        every: Processing-time trigger interval, such as ``"5 minutes"``. If None, the stream
            stops after processing the files that were available at startup.
    """

    files_per_step: int | None = 1000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch and a snapshot of the target as of its latest commit."""

    rows: DataFrame
    tables: Target
    stream: str
    number: int

    def related(self, table: Table, join_keys: Sequence[str]) -> DataFrame:
        """Prefilter a table by this batch's join keys, keeping all matching rows.

        Non-matching rows may remain, but only a few if the table is large.
        """
        return prefilter_by_keys(self.tables.read_or_empty(table), self.rows, join_keys)

    def publish(self, **changes: TableFrames) -> None:
        """Commit the changes through ``Target.publish``, together with the batch id."""
        self.tables.publish(**changes, marks={self.stream: self.number})


def publish_micro_batches(
    name: str,
    stream_df: DataFrame,
    target: Target,
    process_batch: Callable[[MicroBatch], None],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` to publish each micro-batch.

    Writes are idempotent: if Spark replays a batch because the query stopped just after
    publishing, the batch id is recognised and nothing is published twice.
    """

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        tables = target.reopened()
        last_batch_id = tables.marks.get(name, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {name} is older than its published tables"
            )
        if batch_id > last_batch_id:
            process_batch(MicroBatch(batch_df, tables, name, batch_id))

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Compute even replayed batches, since that advances the streaming state. Read back in
            # the caller's session, as a stateful stream's session cannot split skewed joins.
            materialized_df = materialize(batch_df, target.spark)
            for _ in range(MAX_RETRIES):
                with suppress(FileExistsError):
                    return publish_once(materialized_df, batch_id)
            publish_once(materialized_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", target.folder.child(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )
