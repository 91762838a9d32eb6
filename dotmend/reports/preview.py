"""Dry-run reports that preview a repair without modifying any data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.names import ascii_lower, has_dot, exceeds_utf16_length
from dotmend.functions.rows import is_extensionless, is_extensionless_image, is_image
from dotmend.operators.joins import lookup_join, semi_join
from dotmend.reports.storage import detect_file_types
from dotmend.schema import (
    DOCUMENT_KEY,
    FILE_KEY,
    HIT_KEY,
    JOB,
    MAX_NAME_UNITS,
    SEARCH_KEY,
    WORKSPACE_KEY,
    FailureReason,
)
from dotmend.sources.scratch import materialize

# Maps each count column to the new filename extension it counts.
EXTENSION_COUNT_COLUMNS = {"n_jpg": "jpg", "n_tif": "tif", "n_unknown": ""}


def _extension_count_exprs() -> list[Column]:
    is_renamed = F.col("error").isNull()
    return [
        F.count_if(is_renamed & (F.col("extension") == extension)).alias(col_name)
        for col_name, extension in EXTENSION_COUNT_COLUMNS.items()
    ]


def compute_funnel(
    workspaces: DataFrame, files: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count files at each repair stage and candidates by outcome, per workspace."""
    stage_counts = files.groupBy(*WORKSPACE_KEY).agg(
        F.count("*").alias("n_files"),
        F.count_if(is_image()).alias("n_images"),
        F.count_if(is_extensionless_image()).alias("n_dotless"),
    )
    outcome_counts = outcomes.groupBy(*WORKSPACE_KEY).agg(
        F.count("*").alias("n_candidates"),
        F.count_if(F.col("error") == FailureReason.UNREADABLE).alias("n_unreadable"),
        F.count_if(F.col("error") == FailureReason.NAME_TOO_LONG).alias("n_too_long"),
        *_extension_count_exprs(),
    )
    names = workspaces.select(*WORKSPACE_KEY, "workspace_name")
    return names.join(
        stage_counts.join(outcome_counts, WORKSPACE_KEY, "left"), WORKSPACE_KEY, "full"
    ).fillna(0)


def summarize_outcomes_by_job(
    jobs: DataFrame, hits: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count documents, renames by extension and failures per job. Shared files count in each job.

    Counts are pre-aggregated by document and then by search to avoid joining files to jobs.
    """
    failure_count = F.count("error").alias("n_failed")
    by_document = outcomes.groupBy(*DOCUMENT_KEY).agg(
        *_extension_count_exprs(), failure_count
    )
    sum_exprs = [
        F.sum(col_name).alias(col_name)
        for col_name in [*EXTENSION_COUNT_COLUMNS, "n_failed"]
    ]
    by_search = (
        lookup_join(hits.select(*HIT_KEY).distinct(), by_document, DOCUMENT_KEY)
        .groupBy(*SEARCH_KEY)
        .agg(F.count("*").alias("n_documents"), *sum_exprs)
    )
    by_job = lookup_join(jobs.select(*JOB, "search_id"), by_search, SEARCH_KEY)
    return by_job.fillna(0, ["n_documents", *EXTENSION_COUNT_COLUMNS, "n_failed"])


def find_name_collisions(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return renamed files whose new name collides within their document, ignoring ASCII case.

    Each row includes the number of other files with that name and their lowest id. Files are
    aggregated by name instead of self-joined, so many duplicate names in a document add no cost.
    """
    file_id = F.col("file_id")
    first_id = F.col("first_id")
    renamed = outcomes.where(F.col("error").isNull()).select(
        *FILE_KEY, "document_id", "new_filename"
    )
    renamed = materialize(renamed).withColumn(
        "name", ascii_lower(F.col("new_filename"))
    )
    # New names always contain a dot, so only existing names with a dot can collide with them.
    dotted_files = files.where(
        has_dot(F.col("filename")) & F.col("document_id").isNotNull()
    )
    dotted_files = dotted_files.select(
        *FILE_KEY, "document_id", ascii_lower(F.col("filename")).alias("name")
    )
    name_key = [*DOCUMENT_KEY, "name"]
    existing_matches = materialize(semi_join(dotted_files, renamed, name_key))
    candidates = renamed.unionByName(existing_matches, allowMissingColumns=True)

    collisions = (
        candidates.groupBy(*name_key)
        .agg(
            (F.count("*") - 1).alias("n_others"),
            F.min(file_id).alias("first_id"),
            F.count("new_filename").alias("n_renamed"),
        )
        .where((F.col("n_others") > 0) & (F.col("n_renamed") > 0))
    )
    colliding_files = lookup_join(candidates, collisions, name_key, "inner")
    # The lowest other id is the group's minimum, or the second lowest for the file with that id.
    second_ids = (
        colliding_files.where(file_id != first_id)
        .groupBy(*WORKSPACE_KEY, first_id)
        .agg(F.min(file_id).alias("second_id"))
        .withColumnRenamed("first_id", "file_id")
    )
    colliding_renames = colliding_files.where(F.col("new_filename").isNotNull()).join(
        second_ids, FILE_KEY, "left"
    )
    other_file_id = F.coalesce("second_id", first_id).alias("other_file_id")
    return colliding_renames.select(
        *FILE_KEY, "document_id", "new_filename", "n_others", other_file_id
    )


def assess_document_readiness(
    documents: DataFrame, files: DataFrame, store: DataFrame
) -> DataFrame:
    """Report per document whether a repair would give every extensionless image a known extension.

    ``readiness`` is ``no_images``, ``ready`` (nothing to repair), ``fixable`` or ``blocked``.
    """
    extension = F.col("extension")
    fits_name_limit = ~exceeds_utf16_length(
        F.col("filename"), MAX_NAME_UNITS - len(".jpg")
    )
    images = files.where(is_image() & F.col("document_id").isNotNull()).select(
        *DOCUMENT_KEY,
        "location",
        is_extensionless().alias("dotless"),
        fits_name_limit.alias("has_room"),
    )
    known_types = (
        detect_file_types(store).select("location", extension).where(extension != "")
    )
    is_fixable = F.col("dotless") & F.col("has_room") & extension.isNotNull()
    counts = (
        lookup_join(images, known_types, ["location"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count("*").alias("n_images"),
            F.count_if("dotless").alias("n_dotless"),
            F.count_if(is_fixable).alias("n_fixable"),
            (F.bool_or(extension == "jpg") & F.bool_or(extension == "tif")).alias(
                "mixed_types"
            ),
        )
    )
    readiness = (
        F.when(F.col("n_images") == 0, "no_images")
        .when(F.col("n_dotless") == 0, "ready")
        .when(F.col("n_fixable") == F.col("n_dotless"), "fixable")
        .otherwise("blocked")
    )
    count_cols = ["n_images", "n_dotless", "n_fixable"]
    return (
        documents.select(*DOCUMENT_KEY)
        .join(counts, DOCUMENT_KEY, "left")
        .fillna(dict.fromkeys(count_cols, 0) | {"mixed_types": False})
        .select(*DOCUMENT_KEY, *count_cols, readiness.alias("readiness"), "mixed_types")
    )
