"""Core repair logic: detect each file's type from its header and update its name in the catalog.

Only the catalog changes. Stored files are never renamed or modified.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.names import (
    extract_extension,
    append_extension,
    has_dot,
    exceeds_utf16_length,
    normalize_extension,
    strip_extension,
)
from dotmend.functions.rows import is_extensionless, is_image
from dotmend.functions.signatures import HEADER_BYTES, detect_image_type, extract_header
from dotmend.operators.joins import broadcast_if_small, prefiltered_lookup_join
from dotmend.operators.keyed import DELETE_FLAG, delete_where
from dotmend.operators.selection import find_candidates
from dotmend.options import DEFAULTS, RepairOptions
from dotmend.schema import FILE_KEY, QUARANTINE, FailureReason
from dotmend.sources.disk import read_headers
from dotmend.sources.scratch import materialize

# Page image extensions. Any other text after a dot is part of the name, as in "v1.2 scan".
PAGE_EXTENSIONS = ("bmp", "gif", "jpg", "pdf", "png", "tif")


@dataclass(frozen=True)
class RepairResult:
    """A catalog and the repair outcomes of its evaluated files.

    Attributes:
        files: The catalog before the repair.
        among: A catalog predicate that every evaluated file satisfies. Most rows don't match it,
            so they bypass the rename join and its shuffle.
        outcomes: One materialized row per evaluated file, as returned by ``evaluate_files``.
    """

    files: DataFrame
    among: Column
    outcomes: DataFrame

    @property
    def catalog(self) -> DataFrame:
        """The full catalog with the renames applied."""
        affected = apply_renames(
            self.files.where(self.among), plan_renames(self.outcomes)
        )
        return affected.unionByName(delete_where(self.files, self.among))


def repair_catalog(
    files: DataFrame,
    hits: DataFrame,
    store: DataFrame | None,
    options: RepairOptions = DEFAULTS,
) -> RepairResult:
    """Repair all candidate files matched by the search hits in a single pass.

    This is equivalent to running batches of any size to completion, because every new name has a
    dot and is never a candidate again. The outcomes are materialized once, so the catalog and the
    quarantine stay consistent even if a file is created or deleted during the run.
    """
    return RepairResult(
        files,
        is_extensionless(),
        materialize(evaluate_candidates(files, hits, store, options)),
    )


def repair_bare_dots(
    files: DataFrame, store: DataFrame | None, options: RepairOptions
) -> RepairResult:
    """Repair image names whose only dot is a trailing one, added when their type was unknown."""
    name = F.col("filename")
    extension = F.col("extension")
    has_bare_dot = (
        is_image() & name.endswith(".") & (F.instr(name, ".") == F.length(name))
    )
    proposed_name = F.concat(name, extension)
    error = (
        F.when(extension.isNull(), FailureReason.UNREADABLE)
        .when(extension == "", FailureReason.UNKNOWN_TYPE)
        .when(
            exceeds_utf16_length(proposed_name, options.max_name_length),
            FailureReason.NAME_TOO_LONG,
        )
    )
    rows = attach_types(
        files.where(has_bare_dot).select(*FILE_KEY, name, "location"), store, options
    )
    return RepairResult(
        files, has_bare_dot, materialize(_with_outcome(rows, proposed_name, error))
    )


def repair_misnamed(
    files: DataFrame, store: DataFrame | None, options: RepairOptions = DEFAULTS
) -> RepairResult:
    """Repair image names that contain a dot but whose extension does not match the detected type.

    A trailing dot is stripped, as is a page extension that is wrong or followed by whitespace.
    Any other suffix is kept. The correct extension is then appended unless the remaining name
    already ends with it. Unreadable files and files of unknown type are skipped.
    """
    name = F.col("filename")
    extension = F.col("extension")
    declared_ext = F.col("claimed")
    is_dotted_image = is_image() & has_dot(name)
    rows = files.where(is_dotted_image).select(*FILE_KEY, name, "location")
    rows = attach_types(rows, store, options).withColumn(
        "claimed", extract_extension(name)
    )
    rows = rows.where(
        (extension != "") & (extension != normalize_extension(declared_ext))
    )

    should_strip = normalize_extension(F.rtrim(declared_ext, F.lit(" \t\r\n"))).isin(
        "", *PAGE_EXTENSIONS
    )
    stem = F.col("rest")
    rows = rows.withColumn(
        "rest", F.when(should_strip, strip_extension(name)).otherwise(name)
    )
    rows = rows.withColumn("claimed", extract_extension(stem))
    extension_matches = normalize_extension(declared_ext) == extension
    proposed_name = F.when(extension_matches, stem).otherwise(
        append_extension(stem, extension)
    )
    error = F.when(
        exceeds_utf16_length(proposed_name, options.max_name_length),
        FailureReason.NAME_TOO_LONG,
    )
    outcomes = _with_outcome(rows, proposed_name, error).drop("claimed", "rest")
    return RepairResult(files, is_dotted_image, materialize(outcomes))


def evaluate_candidates(
    files: DataFrame,
    hits: DataFrame,
    store: DataFrame | None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Evaluate the extensionless files matched by the search hits. No other files are read."""
    projected = files.select(
        *FILE_KEY, "document_id", "file_type", "filename", "location"
    )
    candidates = find_candidates(projected, hits, options.images_only)
    return evaluate_files(candidates.drop("file_type"), store, options)


def evaluate_files(
    rows: DataFrame, store: DataFrame | None, options: RepairOptions = DEFAULTS
) -> DataFrame:
    """Compute the repair outcome for each row from its ``filename`` and ``location``.

    Adds ``head``, ``extension``, and either a ``new_filename`` or an ``error``, never both. A
    failure in one file does not affect the others.
    """
    return propose_names(attach_types(rows, store, options), options)


def attach_types(
    rows: DataFrame, store: DataFrame | None, options: RepairOptions = DEFAULTS
) -> DataFrame:
    """Add each file's header bytes as ``head`` and the type detected from them as ``extension``.

    Both are null if the file can't be read.
    """
    if options.locate:
        rows = read_headers(rows, options.locate(F.col("location")))
    elif store is not None:
        rows = prefiltered_lookup_join(rows, read_file_headers(store), ["location"])
    else:
        raise ValueError("give either a file_store table or the locate option")
    return rows.withColumn(
        "extension", detect_image_type(F.col("head"), options.signatures)
    )


def read_file_headers(
    store: DataFrame, num_bytes: int | None = HEADER_BYTES
) -> DataFrame:
    """Return each readable file's ``location`` and ``head`` (first ``num_bytes``, or all if None)."""
    content = F.col("content")
    header = content if num_bytes is None else extract_header(content, num_bytes)
    return store.where(content.isNotNull()).select("location", header.alias("head"))


def propose_names(rows: DataFrame, options: RepairOptions = DEFAULTS) -> DataFrame:
    """Add ``new_filename`` or ``error`` to rows with a ``filename`` and an ``extension``."""
    extension = F.col("extension")
    proposed_name = append_extension(F.col("filename"), extension, options.on_unknown)
    error = F.when(extension.isNull(), FailureReason.UNREADABLE).when(
        exceeds_utf16_length(proposed_name, options.max_name_length),
        FailureReason.NAME_TOO_LONG,
    )
    if options.on_unknown == "keep":
        error = error.when(extension == "", FailureReason.UNKNOWN_TYPE)
    return _with_outcome(rows, proposed_name, error)


def _with_outcome(rows: DataFrame, proposed_name: Column, error: Column) -> DataFrame:
    with_error = rows.withColumn("error", error)
    return with_error.withColumn(
        "new_filename", F.when(F.col("error").isNull(), proposed_name)
    )


def plan_renames(outcomes: DataFrame) -> DataFrame:
    """Return the old and new name of each successfully evaluated file."""
    successful = outcomes.where(F.col("error").isNull())
    return successful.select(
        *FILE_KEY, F.col("filename").alias("old_filename"), "new_filename"
    )


def quarantine_errors(outcomes: DataFrame) -> DataFrame:
    """Return a quarantine record, including the failure reason, for each failed file."""
    return outcomes.where(F.col("error").isNotNull()).select(QUARANTINE.columns)


def build_quarantine_changes(outcomes: DataFrame) -> DataFrame:
    """Build the quarantine change set: upserts for failed files and deletes for renamed ones."""
    return outcomes.select(
        *QUARANTINE.columns, F.col("error").isNull().alias(DELETE_FLAG)
    )


def apply_renames(files: DataFrame, renames: DataFrame) -> DataFrame:
    """Update ``filename`` to ``new_filename``. ``renames`` must have at most one row per file.

    Other columns are unchanged, and renames for files no longer in the catalog are ignored.
    """
    new_names = renames.select(*FILE_KEY, F.col("new_filename").alias("_name"))
    joined = files.join(broadcast_if_small(new_names, beside=files), FILE_KEY, "left")
    return joined.withColumn("filename", F.coalesce("_name", "filename")).drop("_name")
