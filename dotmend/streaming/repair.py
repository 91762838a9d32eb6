"""Streaming repairs triggered by new files, search hits or change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dotmend.operators.changes import as_catalog_rows, winning_changes
from dotmend.operators.joins import semi_join, prefilter_by_keys, anti_join
from dotmend.operators.keyed import DELETE_FLAG
from dotmend.operators.renames import apply_renames, evaluate_files, plan_renames
from dotmend.operators.selection import (
    filter_eligible_files,
    filter_hits_by_jobs,
    filter_open_jobs,
    filter_files_by_hits,
)
from dotmend.options import DEFAULTS, RepairOptions
from dotmend.plans.common import select_outcome_columns, read_hits, read_store
from dotmend.schema import (
    CATALOG,
    CHANGES,
    DOCUMENT_KEY,
    FILE_KEY,
    HITS,
    LONG,
    QUEUE,
    SAVED_HITS,
    TEXT,
    Table,
    columns,
)
from dotmend.sources.scratch import materialize
from dotmend.sources.warehouse import TableFrames, Target
from dotmend.streaming.steps import (
    AVAILABLE_NOW,
    TriggerConfig,
    MicroBatch,
    publish_micro_batches,
)

_OUTCOME_SCHEMA = columns(
    workspace_id=LONG, file_id=LONG, old_filename=TEXT, new_filename=TEXT, error=TEXT
)

ARRIVAL_OUTCOMES = Table("arrival_outcomes", _OUTCOME_SCHEMA)
PAIRED_OUTCOMES = Table("paired_outcomes", _OUTCOME_SCHEMA)

# State for joining files to hits: documents with a hit, and files that arrived before their hit.
HIT_DOCUMENTS = Table("hit_documents", columns(workspace_id=LONG, document_id=LONG))
EARLY_FILES = Table(
    "early_files",
    columns(
        workspace_id=LONG, file_id=LONG, document_id=LONG, filename=TEXT, location=TEXT
    ),
)


def start_repair(
    target: Target,
    options: RepairOptions = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the repair outcome of each incoming file that matches an open job's search.

    The queue and hits are reloaded for every micro-batch. A file is not reprocessed if a hit on
    its document arrives later; use ``start_repair_late_hits`` to handle late-arriving hits.
    """

    def process_batch(batch: MicroBatch) -> None:
        hits_df = prefilter_by_keys(read_hits(batch.tables), batch.rows, DOCUMENT_KEY)
        hits_df = filter_hits_by_jobs(
            hits_df, filter_open_jobs(batch.tables.read(QUEUE))
        )
        candidates_df = filter_files_by_hits(batch.rows, hits_df)
        outcomes_df = evaluate_files(
            candidates_df, read_store(batch.tables, options), options
        )
        batch.publish(append={ARRIVAL_OUTCOMES: select_outcome_columns(outcomes_df)})

    return publish_micro_batches(
        "repair",
        _stream_arriving_files(target, options, pace),
        target,
        process_batch,
        pace,
    )


def stream_repair(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Repair files as they appear in the catalog while their job is open; return all outcomes."""
    tables = Target(spark, source, target)
    start_repair(tables, options, pace).awaitTermination()
    return tables.reopened().read_or_empty(ARRIVAL_OUTCOMES)


def start_repair_late_hits(
    target: Target,
    options: RepairOptions = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each file's outcome once both the file and a hit on its document have arrived.

    They may arrive in either order, with any delay. Join state is appended to target tables
    because a stream-stream join could not distribute the state of one heavily skewed document
    across tasks. Saved search results take effect once refreshed, and are processed at stream
    startup or in the next micro-batch.
    """
    hits_df = target.stream(HITS, pace.files_per_step).select(*DOCUMENT_KEY)
    arrivals_df = _stream_arriving_files(target, options, pace).unionByName(
        hits_df, allowMissingColumns=True
    )

    def process_batch(batch: MicroBatch) -> None:
        _process_saved_hits(batch.tables, options)
        batch.publish(append=_join_files_and_hits(batch.tables, batch.rows, options))

    _process_saved_hits(target.reopened(), options)
    return publish_micro_batches(
        "repair_late_hits", arrivals_df, target, process_batch, pace
    )


def _join_files_and_hits(
    tables: Target, arrivals_df: DataFrame, options: RepairOptions
) -> TableFrames:
    """Return the outcomes and join state to append for new files and hits (null ``file_id``)."""
    is_file = F.col("file_id").isNotNull()
    previous_hits_df, early_files_df = (
        prefilter_by_keys(tables.read_or_empty(table), arrivals_df, DOCUMENT_KEY)
        for table in (HIT_DOCUMENTS, EARLY_FILES)
    )
    files_df = arrivals_df.where(is_file)
    batch_hits_df = arrivals_df.where(~is_file).select(*DOCUMENT_KEY)
    new_hits_df = batch_hits_df.distinct().join(
        previous_hits_df, DOCUMENT_KEY, "left_anti"
    )
    all_hits_df = previous_hits_df.unionByName(batch_hits_df)
    matched_df = semi_join(files_df, all_hits_df, DOCUMENT_KEY).unionByName(
        semi_join(early_files_df, new_hits_df, DOCUMENT_KEY)
    )
    return {
        PAIRED_OUTCOMES: select_outcome_columns(
            evaluate_files(matched_df, read_store(tables, options), options)
        ),
        HIT_DOCUMENTS: new_hits_df,
        EARLY_FILES: anti_join(files_df, all_hits_df, DOCUMENT_KEY),
    }


def _process_saved_hits(tables: Target, options: RepairOptions) -> None:
    latest_refresh = tables.marks.get(SAVED_HITS.name)
    if latest_refresh != tables.marks.get("paired_refresh"):
        hits_df = tables.read(SAVED_HITS).select(*DOCUMENT_KEY).to(EARLY_FILES.schema)
        tables.publish(
            append=_join_files_and_hits(tables, hits_df, options),
            marks={"paired_refresh": latest_refresh},
        )


def stream_repair_late_hits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Repair a file once both it and a hit have arrived, in either order; return all outcomes."""
    tables = Target(spark, source, target)
    start_repair_late_hits(tables, options, pace).awaitTermination()
    return tables.reopened().read_or_empty(PAIRED_OUTCOMES).drop("old_filename")


def start_catalog_upsert(
    target: Target,
    options: RepairOptions = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert change events into the target's catalog, repairing filenames before the write.

    The streaming state retains each file's latest change, including deletes, so an out-of-order
    older change never restores a deleted file. Each micro-batch writes only affected workspaces.
    """

    def process_batch(batch: MicroBatch) -> None:
        changed_df = filter_eligible_files(
            batch.rows.where(~F.col(DELETE_FLAG)), options.images_only
        )
        changed_df = changed_df.select(*FILE_KEY, "filename", "location")
        outcomes_df = materialize(
            evaluate_files(changed_df, read_store(batch.tables, options), options)
        )
        batch.publish(
            merge={CATALOG: apply_renames(batch.rows, plan_renames(outcomes_df))}
        )

    latest_changes_df = as_catalog_rows(
        winning_changes(target.stream(CHANGES, pace.files_per_step))
    )
    return publish_micro_batches(
        "catalog_upsert",
        latest_changes_df,
        target,
        process_batch,
        pace,
        output_mode="update",
    )


def stream_catalog_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the catalog from the change stream, repairing changed images, and return it."""
    tables = Target(spark, source, target)
    start_catalog_upsert(tables, options, pace).awaitTermination()
    return tables.reopened().read(CATALOG)


def _stream_arriving_files(
    target: Target, options: RepairOptions, pace: TriggerConfig
) -> DataFrame:
    files_df = filter_eligible_files(
        target.stream(CATALOG, pace.files_per_step), options.images_only
    )
    return files_df.where(F.col("document_id").isNotNull()).select(EARLY_FILES.columns)
