"""Regression model for the duration of a worker call.

Time per file is a function of batch size, multiplied by one factor for the workspace's storage and
one for the worker. The model is linear in log space, which limits the influence of slow outliers.
When training data is sparse, ridge regularisation shrinks it toward a constant rate.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotmend.functions.rows import is_productive
from dotmend.sources.scratch import materialize

# Ids are hashed into this many features, so the model size does not grow with the data.
N_FEATURES = 1 << 15

# Prior strength: a coefficient estimated from this many calls is shrunk by half.
PRIOR_CALLS = 1.0

# Log batch size is centred on this size to reduce collinearity of the linear and quadratic terms.
_REFERENCE_BATCH_SIZE = 1000

_FEATURES = ["size", "size_squared", "workspace", "worker"]


def get_timed_calls(reports: DataFrame) -> DataFrame:
    """Return the distinct successful calls with a non-empty batch and a positive duration."""
    columns = [
        "report_id",
        "reported_at",
        "workspace_id",
        "worker_id",
        "batch_files",
        "elapsed_ms",
    ]
    return reports.where(is_productive()).select(columns).distinct()


def train(calls: DataFrame) -> PipelineModel | None:
    """Fit the model to timed calls, or return None if there are none."""
    label = F.log(F.col("elapsed_ms") / F.col("batch_files")).alias("label")
    examples = materialize(_with_features(calls).select(*_FEATURES, label))
    n_calls = examples.count()
    if not n_calls:
        return None
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=N_FEATURES
    )
    ridge = LinearRegression(
        regParam=PRIOR_CALLS / n_calls, standardization=False, tol=1e-4
    )
    return Pipeline(stages=[hasher, ridge]).fit(examples)


def predict(batches: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_ms`` to rows with ``batch_files``, ``workspace_id`` and ``worker_id``.

    Null or unseen workspaces and workers are treated as average.
    """
    if model is None:
        return batches.withColumn("predicted_ms", F.lit(None).cast("double"))
    scored = model.transform(_with_features(batches))
    predicted_ms = F.exp("prediction") * F.col("batch_files")
    return scored.select(*batches.columns, predicted_ms.alias("predicted_ms"))


def forecast(
    jobs: DataFrame, model: PipelineModel | None, batch_size: int
) -> DataFrame:
    """Add ``n_batches`` and ``forecast_seconds`` to jobs with an ``owner_id`` and ``n_pending``.

    Only the last batch of a job can be partial, so each job needs at most two predictions.
    """
    pending = F.col("n_pending")
    size = F.lit(batch_size).cast("long")
    full = F.struct(size.alias("batch_files"), F.floor(pending / size).alias("n"))
    partial = F.struct(
        (pending % size).alias("batch_files"), F.lit(1).cast("long").alias("n")
    )
    batches = jobs.select(
        "*", F.col("owner_id").alias("worker_id"), F.inline(F.array(full, partial))
    )
    predictions = predict(batches.where(F.col("batch_files") > 0), model)
    return predictions.groupBy(jobs.columns).agg(
        F.sum("n").alias("n_batches"),
        (F.sum(F.col("n") * F.col("predicted_ms")) / 1000).alias("forecast_seconds"),
    )


def _with_features(calls: DataFrame) -> DataFrame:
    log_size = F.log(F.col("batch_files") / _REFERENCE_BATCH_SIZE)
    return calls.withColumns(
        {
            "size": log_size,
            "size_squared": log_size * log_size,
            "workspace": F.col("workspace_id").cast("string"),
            "worker": F.col("worker_id").cast("string"),
        }
    )
