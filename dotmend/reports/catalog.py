"""Pre-repair catalog profiling and root cause analysis of missing extensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dotmend.functions.names import extension_of, has_dot, exceeds_utf16_length
from dotmend.functions.rows import (
    is_extensionless,
    is_extensionless_image,
    is_image,
    is_not_true,
)
from dotmend.operators.joins import lookup_join, semi_join
from dotmend.operators.ordered import OrderedGroups, sum_before
from dotmend.operators.selection import filter_hits_by_jobs, filter_open_jobs
from dotmend.schema import (
    DOCUMENT_KEY,
    FILE_KEY,
    MAX_LOCATION_UNITS,
    MAX_NAME_UNITS,
    WORKSPACE_KEY,
)
from dotmend.sources.scratch import materialize


def find_rule_violations(files: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per catalog row and violated validation ``rule``."""
    name = F.col("filename")
    location = F.col("location")
    rules = {
        "no_filename": name.isNull(),
        "name_too_long": exceeds_utf16_length(name, MAX_NAME_UNITS),
        "no_location": location.isNull() | (location == ""),
        "location_too_long": exceeds_utf16_length(location, MAX_LOCATION_UNITS),
        "no_type": F.col("file_type").isNull(),
        "no_document": F.col("document_id").isNull(),
    }
    violated_rules = F.array(
        *(F.when(condition, rule) for rule, condition in rules.items())
    )
    violations = files.select(*FILE_KEY, F.explode(violated_rules).alias("rule")).where(
        F.col("rule").isNotNull()
    )

    document_refs = files.select(*FILE_KEY, "document_id").where(
        F.col("document_id").isNotNull()
    )
    dangling_refs = lookup_join(
        document_refs, documents.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_anti"
    )
    return violations.unionByName(
        dangling_refs.select(*FILE_KEY, F.lit("no_document").alias("rule"))
    )


def profile_extensions(files: DataFrame) -> DataFrame:
    """Compute file count, bytes and fraction of the workspace by image flag, name kind and extension."""
    name = F.col("filename")
    size = F.col("size_bytes")
    name_kind = (
        F.when(name.isNull(), "unnamed")
        .when(~has_dot(name), "dotless")
        .when(name.endswith("."), "trailing_dot")
        .otherwise("extension")
    )
    profile = files.groupBy(
        *WORKSPACE_KEY,
        F.coalesce(is_image(), F.lit(False)).alias("is_image"),
        name_kind.alias("name_kind"),
        F.coalesce(extension_of(name), F.lit("")).alias("extension"),
    ).agg(
        F.count("*").alias("n_files"),
        F.sum(F.when(size > 0, size).otherwise(0)).alias("total_bytes"),
    )
    # Arbitrary suffixes make extension cardinality too high for a per-workspace window.
    totals = files.groupBy(*WORKSPACE_KEY).count()
    fraction = F.col("n_files") / F.col("count")
    return (
        lookup_join(profile, totals, WORKSPACE_KEY)
        .withColumn("fraction", fraction)
        .drop("count")
    )


def find_shared_locations(files: DataFrame) -> DataFrame:
    """Return locations referenced by multiple rows, with their most common extension."""
    with_location = files.where(F.col("location") != "")
    shared_locations = materialize(
        with_location.groupBy("location").count().where(F.col("count") > 1)
    )
    location_refs = with_location.select(
        "location",
        *WORKSPACE_KEY,
        extension_of(F.col("filename")).alias("extension"),
        is_extensionless().alias("dotless"),
    )
    grouped_counts = (
        semi_join(location_refs, shared_locations, ["location"])
        .groupingSets(
            [["location", *WORKSPACE_KEY], ["location", "extension"]],
            "location",
            *WORKSPACE_KEY,
            "extension",
        )
        .agg(F.count("*").alias("n"), F.count_if("dotless").alias("dotless"))
    )

    def sum_across_workspaces(column: str) -> Column:
        return F.sum(F.when(F.col("workspace_id").isNotNull(), F.col(column)))

    extension_sort_key = F.when(
        F.col("extension").isNotNull(), F.struct(-F.col("n"), "extension")
    )
    return grouped_counts.groupBy("location").agg(
        sum_across_workspaces("n").alias("n_files"),
        F.count("workspace_id").alias("n_workspaces"),
        sum_across_workspaces("dotless").alias("n_dotless"),
        F.count("extension").alias("n_extensions"),
        F.min(extension_sort_key)["extension"].alias("usual_extension"),
    )


def find_uncovered_documents(
    files: DataFrame, hits: DataFrame, queue: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return documents with extensionless images that are not in any open job's search results."""
    backlog = (
        files.where(is_extensionless_image() & F.col("document_id").isNotNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count("*").alias("n_dotless"), F.min("added_on").alias("waiting_since"))
    )
    # Every join input below has one row per document, so the joins share the same partitioning.
    covered = (
        filter_hits_by_jobs(hits, filter_open_jobs(queue))
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return (
        backlog.join(covered, DOCUMENT_KEY, "left_anti")
        .join(documents.select(*DOCUMENT_KEY, "custodian"), DOCUMENT_KEY, "left")
        .select(*DOCUMENT_KEY, "custodian", "n_dotless", "waiting_since")
    )


def count_daily_arrivals(files: DataFrame) -> DataFrame:
    """Count files, images and extensionless images by workspace and day. Supports streaming input."""
    return (
        files.where(F.col("added_on").isNotNull())
        .groupBy(*WORKSPACE_KEY, F.col("added_on").cast("date").alias("added_day"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(is_image()).alias("n_images"),
            F.count_if(is_extensionless_image()).alias("n_dotless"),
        )
    )


def compute_backlog_growth(files: DataFrame) -> DataFrame:
    """Compute the daily running total and rolling 7-day rate of extensionless images per workspace."""
    # The windows process one row per day, regardless of workspace size.
    daily_window = Window.partitionBy(*WORKSPACE_KEY).orderBy(F.unix_date("added_day"))
    rolling_window = daily_window.rangeBetween(-6, Window.currentRow)
    daily_counts = count_daily_arrivals(files.where(is_image())).drop("n_files")
    return daily_counts.withColumns(
        {
            "backlog": F.sum("n_dotless").over(daily_window),
            "week_rate": F.sum("n_dotless").over(rolling_window)
            / F.sum("n_images").over(rolling_window),
        }
    )


def find_extensionless_runs(files: DataFrame, min_length: int = 10) -> DataFrame:
    """Find long runs of extensionless images in file ID order, which indicate a faulty load.

    ID gaps and non-image files do not end a run; any image that is not extensionless does. Runs
    are identified by the running count of preceding run-ending images (gaps and islands).
    """
    images = files.where(is_image()).select(
        *FILE_KEY,
        "document_id",
        "added_on",
        is_not_true(is_extensionless()).alias("ends_run"),
    )
    ordered = OrderedGroups.of(images, WORKSPACE_KEY, ["file_id"])
    with_run_ids = ordered.scan(run=sum_before(F.col("ends_run")))
    return (
        with_run_ids.rows.where(~F.col("ends_run"))
        .groupBy(*WORKSPACE_KEY, "run")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            F.count("*").alias("n_files"),
            F.count_distinct("document_id").alias("n_documents"),
            F.min("added_on").alias("first_added_on"),
        )
        .where(F.col("n_files") >= min_length)
        .drop("run")
    )
