"""Resolve collisions between repaired filenames within a document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.names import ascii_lower, truncate_utf16, strip_extension
from dotmend.operators.joins import lookup_join
from dotmend.schema import DOCUMENT_KEY, FILE_KEY, MAX_NAME_UNITS

# Matches a suffix that could collide with a generated name: underscores, an id and an extension.
_NUMBERED_NAME_PATTERN = r"(?<!_)(_++)(-?\d++)\.[^.]*+\z"


def assign_unique_names(
    colliding_files: DataFrame,
    planned_catalog: DataFrame,
    max_units: int = MAX_NAME_UNITS,
) -> DataFrame:
    """Add a ``new_filename`` with underscores and the file id inserted before the extension.

    Uses the fewest underscores that make the name unique within its document, ignoring ASCII case,
    and truncates the stem to fit the length limit. A conflicting name must end in the same id, so
    no pairwise comparison of a document's files is needed.

    Args:
        colliding_files: Files with a ``document_id`` and a ``planned_filename`` already in use.
        planned_catalog: The catalog with every file under its planned name.
    """
    name = F.col("filename")
    numbered_names = planned_catalog.where(
        name.contains("_") & name.rlike(_NUMBERED_NAME_PATTERN)
    ).select(
        *DOCUMENT_KEY,
        F.regexp_extract(name, _NUMBERED_NAME_PATTERN, 2)
        .try_cast("long")
        .alias("file_id"),
        F.least(
            F.length(F.regexp_extract(name, _NUMBERED_NAME_PATTERN, 1)),
            F.lit(max_units),
        ).alias("run"),
        ascii_lower(name).alias("rival"),
    )
    conflicts = (
        lookup_join(
            numbered_names, colliding_files, [*DOCUMENT_KEY, "file_id"], "inner"
        )
        .withColumn("underscores", F.explode(F.sequence(F.lit(1), "run")))
        .where(
            ascii_lower(_build_numbered_name(F.col("underscores"), max_units))
            == F.col("rival")
        )
        .groupBy(*FILE_KEY)
        .agg(F.collect_set("underscores").alias("taken"))
    )
    available_counts = F.array_except(
        F.sequence(F.lit(1), F.array_size("taken") + 1), "taken"
    )
    resolved = colliding_files.join(conflicts, FILE_KEY, "left")
    resolved = resolved.withColumn(
        "underscores", F.coalesce(F.array_min(available_counts), F.lit(1))
    )
    unique_name = _build_numbered_name(F.col("underscores"), max_units).alias(
        "new_filename"
    )
    return resolved.select(*colliding_files.columns, unique_name)


def _build_numbered_name(n_underscores: Column, max_units: int) -> Column:
    name = F.col("planned_filename")
    suffix = F.concat(
        F.repeat(F.lit("_"), n_underscores),
        F.col("file_id").cast("string"),
        F.lit("."),
        F.substring_index(name, ".", -1),
    )
    return F.concat(
        truncate_utf16(strip_extension(name), max_units - F.length(suffix)), suffix
    )
