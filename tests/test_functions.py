from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dotmend import RepairOptions
from dotmend.functions import clock, names
from dotmend.functions.chance import is_sampled
from dotmend.functions.locations import build_mount_resolver, share_of
from dotmend.functions.signatures import WIDE_SIGNATURES, detect_image_type, header_hex


def evaluate(spark, data_type, inputs, *functions):
    df = spark.createDataFrame(list(enumerate(inputs)), f"n int, value {data_type}")
    results = df.select(
        "n", *(function(F.col("value")) for function in functions)
    ).collect()
    return [row[1:] if len(functions) > 1 else row[1] for row in sorted(results)]


def test_header_extraction_and_type_detection(spark):
    expected = {
        "FFD8FFE000104A4649460001": ("FFD8FFE000104A46", "jpg"),
        "FFD8FFE0": ("FFD8FFE000000000", "jpg"),
        "49492A00080000000E00": ("49492A0008000000", "tif"),
        "49492A": ("49492A0000000000", "tif"),
        "49492AFF": ("49492AFF00000000", "tif"),
        "FFD8FFE100184578": ("FFD8FFE100184578", ""),
        "4D4D002A00000008": ("4D4D002A00000008", ""),
        "49492B0008000000": ("49492B0008000000", ""),
        "FFD8FF": ("FFD8FF0000000000", ""),
        "00FFD8FFE0": ("00FFD8FFE0000000", ""),
        "": ("0000000000000000", ""),
    }
    contents = [*map(bytes.fromhex, expected), None]
    results = evaluate(spark, "binary", contents, header_hex, detect_image_type)
    assert results == [*expected.values(), (None, None)]


def test_detection_uses_longest_fully_matched_signature(spark):
    def detect(content):
        return detect_image_type(content, WIDE_SIGNATURES | {"ffd8ffe1": "exif"})

    contents = [b"II+", b"II+\0", b"\xff\xd8\xff\xe0", b"\xff\xd8\xff\xe1"]
    assert evaluate(spark, "binary", contents, detect) == ["", "tif", "jpg", "exif"]


@pytest.mark.parametrize(
    "wrong",
    [
        {"signatures": {"FFD": "jpg"}},
        {"signatures": {"": "jpg"}},
        {"signatures": {"FF" * 9: "jpg"}},
        {"signatures": {"FF": ""}},
        {"on_unknown": "skip"},
        {"max_name_length": 0},
    ],
)
def test_rejects_invalid_options(wrong):
    with pytest.raises(ValueError):
        RepairOptions(**wrong)


@given(st.lists(st.text("..aZ É\n．\U0001f4c4", max_size=9), min_size=60, max_size=60))
def test_filename_expressions_match_python_reference(spark, filenames):
    def expected(name):
        stem, dot, suffix = name.rpartition(".")
        extension = suffix.replace("Z", "z") if dot and suffix else None
        return (
            bool(dot),
            extension,
            stem if dot else name,
            len(name.encode("utf-16-le")) > 10,
        )

    functions = names.has_dot, names.extension_of, names.strip_extension
    results = evaluate(
        spark,
        "string",
        filenames,
        *functions,
        lambda name: names.exceeds_utf16_length(name, 5),
    )
    assert results == [expected(name) for name in filenames]


def test_append_extension_handles_unknown_and_null_types(spark):
    def make_appender(on_unknown):
        return lambda extension: names.append_extension(
            F.lit("a"), extension, on_unknown
        )

    results = evaluate(
        spark, "string", ["jpg", "", None], make_appender("dot"), make_appender("keep")
    )
    assert results == [("a.jpg", "a.jpg"), ("a.", "a"), (None, None)]


def test_extracts_share_from_unc_path(spark):
    locations = [r"\\Host\s\a\b", r"\\h\s", "\\\\h\\", r"\\\s\a", r"x\\h\s", "", None]
    assert evaluate(spark, "string", locations, share_of) == [
        r"\\Host\s",
        r"\\h\s",
        *[None] * 5,
    ]


def test_mount_resolver_confines_paths_to_their_share(spark):
    resolve_path = build_mount_resolver(
        {r"\\h\s": "/mnt/s/", r"\\h\s\cold": "s3://cold"}
    )
    expected = {
        r"\\h\s\a\b..c": "/mnt/s/a/b..c",
        r"\\h\s\cold\a": "s3://cold/a",
        r"\\h\s2\a": None,
        r"\\h\s\..\secret": None,
        r"\\h\s\a/../../secret": None,
        None: None,
    }
    assert evaluate(spark, "string", expected, resolve_path) == list(expected.values())


def test_timestamps_are_independent_of_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    aware_time = dst_gap_time.replace(hour=4, tzinfo=timezone(timedelta(hours=2)))
    micros = clock.to_micros(clock.utc_timestamp(dst_gap_time))
    columns = (
        micros,
        clock.from_micros(micros),
        clock.utc_timestamp(aware_time),
        clock.utc_timestamp(),
    )
    *fixed_times, now = spark.range(1).select(*columns).first()
    assert fixed_times == [1741487400_000001, dst_gap_time, dst_gap_time]
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_ids(seed, num_partitions):
        sampled_df = spark.range(0, 5000, 1, num_partitions).where(
            is_sampled(0.1, seed, "id")
        )
        return {row.id for row in sampled_df.collect()}

    assert sample_ids(1, 1) == sample_ids(1, 7) != sample_ids(2, 1)
    assert 400 < len(sample_ids(1, 1)) < 600
