"""Reconciliation reports that compare the catalog with the file store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotmend.functions.locations import extract_basename, share_of
from dotmend.functions.names import extract_extension, has_dot, normalize_extension
from dotmend.functions.rows import is_extensionless_image
from dotmend.functions.signatures import IMAGE_SIGNATURES, detect_image_type, header_hex
from dotmend.operators.joins import lookup_join, anti_join
from dotmend.operators.ordered import top_per_group
from dotmend.schema import FILE_KEY, WORKSPACE_KEY
from dotmend.sources.scratch import materialize

# Number of leading bytes used as the signature of an unrecognised format.
SIGNATURE_BYTES = 4

# Paths share long prefixes, so sorting is much faster with the hash as the leading key.
_LOCATION_KEY = ["location_hash", "location"]


def detect_file_types(store: DataFrame) -> DataFrame:
    """Return each stored file's header and detected extension (empty if unknown, null if unreadable)."""
    content = F.col("content")
    return store.select(
        "location",
        header_hex(content).alias("header"),
        detect_image_type(content).alias("extension"),
    )


def reconcile(files: DataFrame, store: DataFrame) -> DataFrame:
    """Return locations with a discrepancy: ``missing``, ``orphan``, ``locked`` or ``size_differs``."""
    catalog_stats = (
        _with_location_hash(files.where(F.col("location").isNotNull()))
        .groupBy(*_LOCATION_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("size_bytes").alias("least_bytes"),
            F.max("size_bytes").alias("most_bytes"),
        )
    )
    size = F.col("size_bytes")
    finding = (
        F.when(F.col("locked").isNull(), "missing")
        .when(F.col("n_rows").isNull(), "orphan")
        .when(F.col("locked"), "locked")
        .when(
            (F.col("least_bytes") != size) | (F.col("most_bytes") != size),
            "size_differs",
        )
    )
    compared = catalog_stats.join(
        _with_locked_flag(store), _LOCATION_KEY, "full"
    ).select(
        "location",
        finding.alias("finding"),
        F.coalesce("n_rows", F.lit(0)).alias("n_references"),
        size.alias("stored_bytes"),
    )
    return compared.where(F.col("finding").isNotNull())


def count_failures_by_share(files: DataFrame, store: DataFrame) -> DataFrame:
    """Count the catalog rows that reference a missing or locked file, per file share."""
    # Pre-aggregating reduces heavily referenced locations to one row each, with no extra shuffle.
    counts = _with_location_hash(files).groupBy(*_LOCATION_KEY).count()
    joined = counts.join(_with_locked_flag(store), _LOCATION_KEY, "left")
    n_rows = F.col("count")
    is_locked = F.col("locked")
    return (
        joined.groupBy(
            F.coalesce(share_of(F.col("location")), F.lit("other")).alias("share")
        )
        .agg(
            F.sum(n_rows).alias("n_files"),
            F.sum(F.when(is_locked.isNull(), n_rows).otherwise(0)).alias("n_missing"),
            F.sum(F.when(is_locked, n_rows).otherwise(0)).alias("n_locked"),
        )
        .withColumn(
            "failure_rate", (F.col("n_missing") + F.col("n_locked")) / F.col("n_files")
        )
    )


def _with_locked_flag(store: DataFrame) -> DataFrame:
    is_locked = F.col("content").isNull().alias("locked")
    return _with_location_hash(store).select(*_LOCATION_KEY, "size_bytes", is_locked)


def _with_location_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("location_hash", F.xxhash64("location"))


def find_extension_mismatches(files: DataFrame, store: DataFrame) -> DataFrame:
    """Return readable files whose extension is ``wrong`` or ``unconfirmed`` given their content."""
    filename = F.col("filename")
    claimed = F.col("claimed")
    detected = F.col("detected")
    dotted_files = files.where(has_dot(filename)).select(
        *FILE_KEY, filename, "location"
    )
    file_types = (
        detect_file_types(store)
        .select("location", F.col("extension").alias("detected"))
        .dropna()
    )
    finding = F.when((detected != "") & (detected != claimed), "wrong").when(
        (detected == "") & claimed.isin(*IMAGE_SIGNATURES.values()), "unconfirmed"
    )
    return (
        lookup_join(dotted_files, file_types, ["location"], "inner")
        .withColumn("claimed", extract_extension(filename))
        .withColumn("claimed", normalize_extension(claimed))
        .select(*FILE_KEY, filename, claimed, detected, finding.alias("finding"))
        .where(F.col("finding").isNotNull())
    )


def rank_unknown_signatures(
    files: DataFrame, store: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most common signatures of extensionless images of unknown type, per workspace."""
    content = F.col("content")
    unknown_signatures = store.where(detect_image_type(content) == "").select(
        "location", header_hex(content, SIGNATURE_BYTES).alias("signature")
    )
    images = files.where(is_extensionless_image()).select(*FILE_KEY, "location")
    counts = (
        lookup_join(images, unknown_signatures, ["location"], "inner")
        .groupBy(*WORKSPACE_KEY, "signature")
        .agg(F.count("*").alias("n_files"), F.min("file_id").alias("example_file_id"))
    )
    ranked = top_per_group(
        counts, WORKSPACE_KEY, [F.desc("n_files"), "signature"], top_n, "place"
    )
    return ranked.select(
        *WORKSPACE_KEY, "signature", "place", "n_files", "example_file_id"
    )


def propose_relocations(files: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Match each catalog location missing from storage to an orphan it may have been moved to.

    An orphan is a stored file that no catalog row references. It matches if it has the same
    basename and a size that the catalog records for the missing location. ``outcome`` is
    ``not_found``, ``proposed`` for a one-to-one match, or ``ambiguous`` otherwise.

    Orphans are grouped by basename and size to avoid a many-to-many join between, for example,
    thousands of identical thumbnails and thousands of missing ones.
    """
    location = F.col("location")
    basename = extract_basename(F.col("location")).alias("leaf")
    references = files.where(location != "").groupBy(location, "size_bytes").count()
    missing = materialize(
        lookup_join(
            references, stored_files.select(location), ["location"], "left_anti"
        )
    )

    candidates = stored_files.where(
        (extract_basename(location) != "") & F.col("size_bytes").isNotNull()
    )
    orphans = materialize(anti_join(candidates, files, ["location"]).distinct())
    # A file listed with multiple sizes could match twice, so it gets its own group.
    size_counts = orphans.groupBy(location).count()
    is_multi_size = F.col("count") > 1
    group_key = F.struct(
        basename,
        F.when(~is_multi_size, F.col("size_bytes")),
        F.when(is_multi_size, location),
    ).alias("lot")
    orphan_groups = (
        lookup_join(orphans, size_counts, ["location"])
        .groupBy(basename, "size_bytes", group_key)
        .agg(F.count("*").alias("n_files"), F.min(location).alias("orphan"))
    )

    missing_keys = missing.select(location, basename, "size_bytes")
    matches = lookup_join(missing_keys, orphan_groups, ["leaf", "size_bytes"], "inner")
    matches = matches.select(location, "lot", "n_files", "orphan").distinct()
    matches_by_group = matches.groupBy("lot").agg(F.count("*").alias("n_claims"))
    matches_by_location = (
        lookup_join(matches, matches_by_group, ["lot"])
        .groupBy(location)
        .agg(
            F.sum("n_files").alias("n_matches"),
            F.min(F.when(F.col("n_claims") == 1, F.col("orphan"))).alias("unclaimed"),
        )
    )
    proposed_location = F.when(F.col("n_matches") == 1, F.col("unclaimed"))
    outcome = (
        F.when(F.col("n_matches") == 0, "not_found")
        .when(proposed_location.isNotNull(), "proposed")
        .otherwise("ambiguous")
    )
    reference_counts = missing.groupBy(location).agg(
        F.sum("count").alias("n_references")
    )
    summary = reference_counts.join(matches_by_location, "location", "left").fillna(
        {"n_matches": 0}
    )
    return summary.withColumns(
        {"outcome": outcome, "new_location": proposed_location}
    ).drop("unclaimed")
