"""Read and write lossless catalog exports as CSV with a header or as JSON Lines.

In CSV, an empty field is null and ``""`` is the empty string. Quotes inside a field are escaped by
doubling, and backslashes are literal. Each file may use Unix or Windows line endings.
"""

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dotmend.operators.joins import semi_join, anti_join
from dotmend.schema import CATALOG, TEXT, TIME, columns
from dotmend.sources.scratch import materialize

EXPORT_FORMATS = ("csv", "json")

# Multiline CSV and compressed files are not splittable, so cap their size as the catalog grows.
MAX_RECORDS_PER_FILE = 250_000

_UNPARSED = "_unparsed"
_FILE = "_file"
_DAMAGED = "_damaged"

# Read the timestamp as a string. Configuring the parser for CRLF would also rewrite line endings
# inside filenames, so the trailing carriage return is left in this last field instead.
_RAW_SCHEMA = StructType(
    [*CATALOG.schema[:-1], *columns(**{"added_on": TEXT, _UNPARSED: TEXT})]
)

_CSV_HEADER_PATTERN = (
    r"(?i)\A\uFEFF?" + ",".join(f'"?{name}"?' for name in CATALOG.columns) + r"\s*\z"
)
_EMBEDDED_RECORD_PATTERN = r'\n(?:"?-?\d+"?,){2}(?:"?-?\d*"?,){2}'

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from names that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_export(
    files: DataFrame, path: str, format: str, compression: str = "gzip"
) -> None:
    """Export a catalog to a new folder, with at most ``MAX_RECORDS_PER_FILE`` records per file.

    Uncompressed output (compression ``"none"``) is several times larger.
    """
    # By default Spark writes timestamps with only millisecond precision.
    records = files.select(CATALOG.columns).withColumn(
        "added_on", F.col("added_on").cast("string")
    )
    options = _get_format_options(format) | {
        "compression": compression,
        "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
    }
    records.write.format(format).options(**options).save(path)


def read_export(spark: SparkSession, path: str, format: str) -> DataFrame:
    """Read a compressed or uncompressed export using the catalog schema.

    Adds ``reject`` (``malformed``, ``no_key`` or null for a valid record) and ``record`` (the text
    of a rejected record). Filenames can contain line breaks, so each CSV file is read by a single
    task. Split large catalogs across many files.

    Records are materialized with their ``reject`` column, so filtering for rejected records skips
    row groups that contain none.

    If an unclosed quote merges several CSV records into one, that file is reparsed line by line.
    This recovers those records, but rejects the lines of any multiline filename in the file.

    Raises:
        ValueError: A CSV file is missing the catalog header.
    """
    options = _get_format_options(format) | {"columnNameOfCorruptRecord": _UNPARSED}
    if format == "csv":
        return _read_csv(spark, path, options)
    return materialize(
        _validate_records(spark.read.load(path, format, _RAW_SCHEMA, **options)),
        compression="zstd",
    )


def _validate_records(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Validate raw records, returning the catalog columns, ``reject``, ``record`` and ``extra_cols``."""
    raw_timestamp = F.nullif(F.btrim(F.col("added_on"), F.lit("\r")), F.lit(""))
    timestamp = raw_timestamp.try_cast(TIME)
    is_malformed = F.col(_UNPARSED).isNotNull() | (
        raw_timestamp.isNotNull() & timestamp.isNull()
    )
    has_null_key = F.col("workspace_id").isNull() | F.col("file_id").isNull()
    record_json = F.to_json(
        F.struct(*CATALOG.columns[:-1], raw_timestamp.alias("added_on"))
    )
    return parsed.select(
        *CATALOG.columns[:-1],
        timestamp.alias("added_on"),
        F.when(is_malformed, "malformed").when(has_null_key, "no_key").alias("reject"),
        F.when(is_malformed | has_null_key, F.coalesce(_UNPARSED, record_json)).alias(
            "record"
        ),
        *extra_cols,
    )


def _read_csv(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    # Spark reads both empty fields and nullValue as null. The default nullValue is empty, which
    # would turn empty names into nulls, so use a sentinel that no field can contain. Headers are
    # read as records, because Spark would expect them all to have the same line ending.
    options = options | {"nullValue": uuid.uuid4().hex, "header": "false"}
    source_file = F.col("_metadata.file_path").alias(_FILE)
    parsed = spark.read.load(path, "csv", _RAW_SCHEMA, multiLine=True, **options)
    parsed = parsed.select("*", source_file, _has_embedded_records().alias(_DAMAGED))

    # Validate files during parsing. Only their paths reach the driver, which already lists them.
    is_header = F.coalesce(F.col(_UNPARSED).rlike(_CSV_HEADER_PATTERN), F.lit(False))
    headerless_files = F.array_except(
        F.collect_set(_FILE), F.collect_set(F.when(is_header, F.col(_FILE)))
    )
    observation = Observation()
    parsed = parsed.observe(
        observation,
        F.array_min(headerless_files).alias("headless"),
        F.bool_or(_DAMAGED).alias("damaged"),
    )
    records = _validate_records(
        parsed.where(~is_header | F.col(_DAMAGED)), _FILE, _DAMAGED
    )
    records = materialize(records, compression="zstd")
    if observation.get["headless"]:
        raise ValueError(
            f"{observation.get['headless']} lacks the header {','.join(CATALOG.columns)}"
        )
    if not observation.get["damaged"]:
        return records.drop(_FILE, _DAMAGED)

    corrupt_records = records.where(_DAMAGED)
    lines = spark.read.text(path, lineSep="\n").select("value", source_file)
    lines = semi_join(
        lines.where(~F.col("value").isin("", "\r")), corrupt_records, [_FILE]
    )
    unclosed_quote_line = F.when(
        F.regexp_count("value", F.lit('"')) % 2 == 1, F.col("value")
    )
    record = F.from_csv("value", _RAW_SCHEMA.toDDL(), options).alias("record")
    reparsed = lines.select("value", record).select("value", "record.*")
    reparsed = reparsed.withColumn(
        _UNPARSED, F.coalesce(unclosed_quote_line, _UNPARSED)
    ).where(~is_header)
    reparsed = materialize(_validate_records(reparsed), compression="zstd")
    return (
        anti_join(records, corrupt_records, [_FILE])
        .drop(_FILE, _DAMAGED)
        .unionByName(reparsed)
    )


def _has_embedded_records() -> Column:
    """Return whether a record contains subsequent records, even if it parsed successfully."""
    unparsed = F.col(_UNPARSED)
    text_cols = [F.col(name) for name in ("filename", "location")]
    # If a later quote terminates the field, the parser leaves the unclosed quote in the value.
    field_checks = [
        column.startswith('"') & column.rlike(_EMBEDDED_RECORD_PATTERN)
        for column in text_cols
    ]
    rejected_text = F.when(unparsed.isNotNull(), F.concat_ws("", unparsed, *text_cols))
    return (
        F.concat_ws("", rejected_text, "added_on").rlike(_EMBEDDED_RECORD_PATTERN)
        | field_checks[0]
        | field_checks[1]
    )


def _get_format_options(format: str) -> dict[str, str]:
    if format not in EXPORT_FORMATS:
        raise ValueError(
            f"the export format must be one of {EXPORT_FORMATS}, not {format!r}"
        )
    return dict(_CSV_OPTIONS) if format == "csv" else {}
