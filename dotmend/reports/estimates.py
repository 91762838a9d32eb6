"""Approximate reports based on sketches and sampling, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.chance import is_sampled, seeded_hash
from dotmend.functions.rows import is_extensionless_image
from dotmend.functions.signatures import DETECTED_KINDS, detect_file_kind
from dotmend.operators.ordered import top_per_group
from dotmend.operators.renames import attach_types
from dotmend.operators.selection import filter_status
from dotmend.options import DEFAULTS, RepairOptions
from dotmend.schema import DOCUMENT_KEY, FILE_KEY, ITEM_KEY, WORKSPACE_KEY, FileStatus

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

QUANTILES = {"p05_bytes": 0.05, "p50_bytes": 0.5, "p95_bytes": 0.95}


def estimate_backlog_size(files: DataFrame) -> DataFrame:
    """Count extensionless images and estimate their distinct documents and locations.

    Returns one row per workspace, plus a total row with a null ID that merges their sketches.
    """

    def build_sketch(*key_columns: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.col(key_columns[-1]).isNotNull(), F.xxhash64(*key_columns)),
            SKETCH_BITS,
        )

    by_workspace = (
        files.where(is_extensionless_image())
        .groupBy(*WORKSPACE_KEY)
        .agg(
            F.count("*").alias("n_dotless"),
            build_sketch(*DOCUMENT_KEY).alias("documents"),
            build_sketch("location").alias("locations"),
        )
    )
    overall = by_workspace.agg(
        F.coalesce(F.sum("n_dotless"), F.lit(0)).alias("n_dotless"),
        F.hll_union_agg("documents").alias("documents"),
        F.hll_union_agg("locations").alias("locations"),
    )
    return by_workspace.unionByName(overall, allowMissingColumns=True).select(
        *WORKSPACE_KEY,
        "n_dotless",
        F.hll_sketch_estimate("documents").alias("approx_documents"),
        F.hll_sketch_estimate("locations").alias("approx_locations"),
    )


def estimate_size_quantiles(store: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of stored file size by detected type."""
    percentiles = F.percentile_approx(
        "size_bytes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        store.where(F.col("size_bytes").isNotNull())
        .groupBy(detect_file_kind(F.col("content")).alias("detected"))
        .agg(
            F.count("*").alias("n_files"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_type_distribution(
    files: DataFrame,
    store: DataFrame | None,
    sample_fraction: float = 0.1,
    seed: int = 0,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Return the fraction of each detected type in a random sample of the extensionless images.

    Only the sampled files are read. Returns a row for every type, even if the sample is empty.
    """
    images = files.where(is_extensionless_image()).select(*FILE_KEY, "location")
    sample = attach_types(
        images.where(is_sampled(sample_fraction, seed, *FILE_KEY)), store, options
    )
    type_counts = sample.groupBy(detect_file_kind(F.col("head")).alias("kind")).count()
    population_count = images.groupBy().count().withColumn("kind", F.lit("n_dotless"))

    def sum_for_kind(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(
            kind
        )

    fraction = F.try_divide("n", "n_sampled").alias("fraction")
    return (
        type_counts.unionByName(population_count)
        .agg(sum_for_kind("n_dotless"), *map(sum_for_kind, DETECTED_KINDS))
        .withColumn("n_sampled", sum(map(F.col, DETECTED_KINDS)))
        .unpivot(["n_dotless", "n_sampled"], list(DETECTED_KINDS), "detected", "n")
        .select("detected", "n_dotless", "n_sampled", fraction)
    )


def sample_ready_renames(
    worklist: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` ready items per workspace and extension group, with group sizes."""
    name = F.col("filename")
    group_key = [*WORKSPACE_KEY, "ending"]
    known_extension = F.when(name.endswith(".jpg"), "jpg").when(
        name.endswith(".tif"), "tif"
    )
    ready = (
        filter_status(worklist, include=[FileStatus.READY])
        .select(*ITEM_KEY, name)
        .distinct()
    )
    ready = ready.withColumn("ending", known_extension.otherwise("other"))
    group_sizes = ready.groupBy(*group_key).agg(F.count("*").alias("n_ready"))
    sample = top_per_group(
        ready,
        group_key,
        [seeded_hash(seed, *ITEM_KEY), "job_id", "file_id"],
        sample_size,
        "draw_no",
    )
    return sample.join(group_sizes, group_key).select(
        *group_key, "draw_no", "n_ready", "job_id", "file_id", name
    )
