"""Jobs that learn models and rules from the data and persist them in the target."""

import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.functions.chance import is_sampled
from dotmend.functions.clock import utc_timestamp
from dotmend.functions.rows import is_extensionless
from dotmend.learning import batch_time, clusters, file_types, signatures
from dotmend.learning.examples import label_files
from dotmend.operators.renames import RepairResult, attach_types, propose_names
from dotmend.operators.selection import find_candidates, filter_open_jobs
from dotmend.operators.worklist import filter_pending_items
from dotmend.options import BATCH_SIZE, RepairOptions
from dotmend.plans.common import select_outcome_columns, publish_repair, read_hits
from dotmend.schema import (
    CATALOG,
    FILE_KEY,
    ITEM_KEY,
    JOB,
    QUEUE,
    REPORTS,
    STORE,
    WORKLIST,
    Table,
)
from dotmend.sources.scratch import materialize
from dotmend.sources.warehouse import Target

SIGNATURES = Table("signatures")
TYPE_RULES = Table("file_type_rules")
TYPE_ACCURACY = Table("file_type_accuracy")
UNKNOWN_FILES = Table("unknown_files")

HOLDOUT_FRACTION = 0.2

KEEP_UNKNOWN = RepairOptions(on_unknown="keep")

# Default training cutoff (UTC). The batch time model is trained on calls before this time.
TRAINING_END = datetime(2025, 6, 1)


def discover_signatures(
    spark: SparkSession, source: str, target: str | None = None, min_examples: int = 20
) -> DataFrame:
    """Mine signatures from files that have an extension and publish them for later repairs."""
    tables = Target(spark, source, target)
    mined_signatures = signatures.mine_signatures(
        tables.read(CATALOG), tables.read(STORE), min_examples
    )
    tables.publish({SIGNATURES: mined_signatures})
    return tables.read(SIGNATURES)


def repair_with_learned_signatures(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    options: RepairOptions = KEEP_UNKNOWN,
) -> DataFrame:
    """Repair all images with search hits, using learned signatures if no configured one matches.

    Reuses published signatures if available and mines them first otherwise. Files whose type is
    still unknown are quarantined by default. Returns each candidate's outcome.
    """
    tables = Target(spark, source, target)
    files = tables.read(CATALOG)
    store = tables.read(STORE)
    if not tables.has(SIGNATURES):
        tables.publish({SIGNATURES: signatures.mine_signatures(files, store)})

    candidates = find_candidates(files, read_hits(tables), options.images_only)
    typed_files = attach_types(
        candidates.select(*FILE_KEY, "filename", "location"), store, options
    )
    typed_files = signatures.fill_unknown_types(
        materialize(typed_files), tables.read(SIGNATURES)
    )
    outcomes = materialize(propose_names(typed_files, options))
    publish_repair(tables, RepairResult(files, is_extensionless(), outcomes))
    return select_outcome_columns(outcomes)


def classify_file_types(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seed: int = 0,
    retrain: bool = False,
) -> DataFrame:
    """Train on the bytes of files with an extension and predict a type for every readable file.

    Holds out 20% of the stored files and publishes per-label accuracy on that set. The rules are
    also published, and later runs with the same target and seed reuse them without retraining.
    """
    tables = Target(spark, source, target)
    examples = label_files(tables.read(CATALOG), tables.read(STORE), n_bytes=None)
    is_held_out = is_sampled(HOLDOUT_FRACTION, seed, "location").alias("held_out")
    examples = materialize(examples.select(*FILE_KEY, "label", is_held_out, "head"))
    if retrain or tables.marks.get("file_type_seed") != seed:
        rules = file_types.train(
            examples.where(~F.col("held_out") & F.col("label").isNotNull())
        )
        tables.publish({TYPE_RULES: rules}, marks={"file_type_seed": seed})

    predictions = file_types.predict(examples, tables.read(TYPE_RULES)).drop("head")
    tables.publish(
        {TYPE_ACCURACY: file_types.accuracy_by_label(predictions.where("held_out"))}
    )
    return predictions


def cluster_unknown_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    draws: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster unrecognised files by their leading bytes and return a few samples per cluster.

    The cluster assignments are published as ``unknown_files``.
    """
    tables = Target(spark, source, target)
    assignments = clusters.assign_clusters(tables.read(CATALOG), tables.read(STORE))
    tables.publish({UNKNOWN_FILES: assignments})
    return clusters.describe_clusters(tables.read(UNKNOWN_FILES), draws, seed)


def predict_batch_time(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    training_end: datetime = TRAINING_END,
    retrain: bool = False,
) -> DataFrame:
    """Train on calls before ``training_end`` and predict the batch time of the remaining calls.

    The model is saved and reused by later runs with the same target and ``training_end``.
    """
    tables = Target(spark, source, target)
    calls = batch_time.get_timed_calls(tables.read(REPORTS))
    model = _load_or_train_batch_time_model(tables, calls, training_end, retrain)
    test_calls = calls.where(F.col("reported_at") >= utc_timestamp(training_end))
    predictions = batch_time.predict(test_calls, model)
    return predictions.select("report_id", "batch_files", "elapsed_ms", "predicted_ms")


def forecast_job_runtime(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_size: int = BATCH_SIZE,
    training_end: datetime | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Forecast the remaining worker runtime for each open job that has pending files.

    Uses the same model as ``predict_batch_time``. By default it is trained on all calls to date and
    retrained when new calls have been reported.
    """
    tables = Target(spark, source, target)
    calls = batch_time.get_timed_calls(tables.read(REPORTS))
    model = _load_or_train_batch_time_model(tables, calls, training_end, retrain)
    pending = filter_pending_items(tables.read(WORKLIST)).select(*ITEM_KEY).distinct()
    backlog = pending.groupBy(*JOB).agg(F.count("*").alias("n_pending"))
    jobs = (
        filter_open_jobs(tables.read(QUEUE)).select(*JOB, "owner_id").join(backlog, JOB)
    )
    return batch_time.forecast(jobs, model, batch_size)


def _load_or_train_batch_time_model(
    tables: Target, calls: DataFrame, training_end: datetime | None, retrain: bool
) -> PipelineModel | None:
    """Load the model for ``training_end`` (all calls if None), training and saving it if needed."""
    if training_end:
        model_key = f"batch_time_model until {training_end.isoformat()}"
        latest_report_id = None
        calls = calls.where(F.col("reported_at") < utc_timestamp(training_end))
    else:
        model_key = "batch_time_model of all calls"
        latest_report_id = calls.agg(F.max("report_id")).first()[0]
    model_metadata = tables.marks.get(model_key)
    if (
        model_metadata
        and model_metadata["newest_report"] == latest_report_id
        and not retrain
    ):
        return PipelineModel.load(tables.folder.child(model_metadata["folder"]))
    model = batch_time.train(calls)
    if model:
        folder = f"batch_time_model/{uuid.uuid4().hex}"
        model.save(tables.folder.child(folder))
        tables.publish(
            marks={model_key: {"folder": folder, "newest_report": latest_report_id}}
        )
    return model
