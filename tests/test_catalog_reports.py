"""Hand-written boundary tests for the catalog and file share reports."""

from datetime import date

from dotmend.plans import reporting
from tests.support import (
    JPEG,
    make_timestamp,
    file,
    make_hit,
    job,
    values,
    write_source,
)

SECONDS_PER_DAY = 86_400


def test_headers_are_padded_and_unreadable_is_distinct_from_unknown(spark, source):
    contents = [
        "FFD8FFE0",
        "FFD8FF",
        "00FFD8FFE0",
        "49492AFF0102030405",
        "4D4D002A",
        "",
    ]
    store = [
        {"location": str(n), "content": bytes.fromhex(c)}
        for n, c in enumerate(contents)
    ]
    write_source(source, file_store=[*store, {"location": "locked"}])
    assert values(reporting.sniff_stored_files(spark, source)) == [
        ("0", "FFD8FFE000000000", "jpg"),
        ("1", "FFD8FF0000000000", ""),
        ("2", "00FFD8FFE0000000", ""),
        ("3", "49492AFF01020304", "tif"),
        ("4", "4D4D002A00000000", ""),
        ("5", "0000000000000000", ""),
        ("locked", None, None),
    ]


def test_length_limits_count_utf16_units_and_row_can_violate_multiple_rules(
    spark, source
):
    files = [
        file(1, "😀" * 100, "😀" * 1000),
        file(2, "😀" * 100 + " ", "😀" * 1000 + " ", file_type=0),
        file(3, "", " "),
        file(4, None, "", file_type=None, document_id=None),
        file(5, "a", None, workspace_id=2),
    ]
    write_source(
        source,
        file_catalog=files,
        case_documents=[{"workspace_id": 1, "document_id": 1}],
    )
    assert values(reporting.validate_catalog(spark, source), "file_id", "rule") == [
        (2, "location_too_long"),
        (2, "name_too_long"),
        *[
            (4, rule)
            for rule in ("no_document", "no_filename", "no_location", "no_type")
        ],
        (5, "no_document"),
        (5, "no_location"),
    ]


def test_reconciliation_reports_first_finding_per_location_and_ignores_null_sizes(
    spark, source
):
    catalog_sizes = [
        ("", 1),
        (None, 1),
        ("locked", 2),
        ("cut", 1),
        ("cut", 2),
        ("sound", 1),
    ]
    catalog_sizes += [("sound", None), ("unsized", 5)]
    store_sizes = {"cut": 1, "sound": 1, "unsized": None}
    store = [
        {"location": path, "content": JPEG, "size_bytes": n}
        for path, n in store_sizes.items()
    ]
    store += [{"location": path, "size_bytes": 1} for path in ("locked", "LOCKED")]
    files = [
        file(n, "a", path, size_bytes=size)
        for n, (path, size) in enumerate(catalog_sizes)
    ]
    write_source(source, file_catalog=files, file_store=store)
    assert values(reporting.reconcile_catalog_store(spark, source)) == [
        ("", "missing", 1, None),
        ("LOCKED", "orphan", 0, 1),
        ("cut", "size_differs", 2, 1),
        ("locked", "locked", 1, 1),
    ]


def test_extension_mismatches_normalize_only_ascii_case_and_aliases(spark, source):
    files = [
        file(1, "a.JPEG"),
        file(2, "a.Tiff", "tiff"),
        file(3, "a"),
        file(4, "a.tif", "locked"),
    ]
    files += [file(5, "a.gif", "png"), file(6, "a.jpg "), file(7, "a.", file_type=None)]
    files += [file(8, "a.jpg.TIFF"), file(9, "a.jpeg", "exif")]
    write_source(source, file_catalog=files)
    assert values(
        reporting.extension_mismatches(spark, source).drop("workspace_id")
    ) == [
        (6, "a.jpg ", "jpg ", "jpg", "wrong"),
        (7, "a.", "", "jpg", "wrong"),
        (8, "a.jpg.TIFF", "tif", "jpg", "wrong"),
        (9, "a.jpeg", "jpg", "", "unconfirmed"),
    ]


def test_document_is_covered_only_by_open_job_in_same_workspace(spark, source):
    files = [file(1, "a"), file(1, "a", workspace_id=2), file(2, "a", document_id=None)]
    files += [
        file(3, "", document_id=2, added_on=make_timestamp(5)),
        file(4, "a", document_id=2),
    ]
    files += [
        file(5, "a.jpg", document_id=2, added_on=make_timestamp(0)),
        file(6, None, document_id=3),
    ]
    write_source(
        source,
        file_catalog=files,
        search_hits=[make_hit(1), make_hit(1, workspace_id=2), make_hit(2, 2)],
        job_queue=[job(1, 2), job(2, 4, search_id=2), job(3, 5, search_id=2)],
        case_documents=[
            {"workspace_id": 1, "document_id": n, "custodian": "A "} for n in (1, 2)
        ],
    )
    expected = [(1, 2, "A ", 2, make_timestamp(5)), (2, 1, None, 1, None)]
    assert values(reporting.uncovered_documents(spark, source)) == expected


def test_shared_locations_break_most_common_extension_ties_by_lowest_value(
    spark, source
):
    names = ["a.é", "b.é", "a.Z", "b.z", "a.b", "a.", "b.", "c.", "", None]
    files = [file(n, name, "hot", workspace_id=n % 3) for n, name in enumerate(names)]
    paths = ["pair", "pair", "PAIR", "", "", None, None]
    write_source(
        source, file_catalog=files + [file(n, "a", p) for n, p in enumerate(paths, 20)]
    )
    expected = [("hot", 10, 3, 1, 3, "z"), ("pair", 2, 1, 2, 0, None)]
    assert values(reporting.shared_locations(spark, source)) == expected


def test_extension_profile_sums_only_positive_sizes_and_lowercases_only_ascii(
    spark, source
):
    file_sizes = [
        ("a.TIF", 3),
        ("a.b.tif", 1 << 40),
        (".tif", -9),
        ("a.É ", None),
        ("", 0),
        ("a.b.", 1),
    ]
    files = [
        file(n, name, size_bytes=size) for n, (name, size) in enumerate(file_sizes)
    ]
    files += [
        file(8, None),
        file(9, "a。jpg", file_type=None),
        file(1, "a", workspace_id=2),
    ]
    write_source(source, file_catalog=files)
    assert values(reporting.extension_census(spark, source)) == [
        (1, False, "dotless", "", 1, 0, 1 / 8),
        (1, True, "dotless", "", 1, 0, 1 / 8),
        (1, True, "extension", "tif", 3, 3 + (1 << 40), 3 / 8),
        (1, True, "extension", "É ", 1, 0, 1 / 8),
        (1, True, "trailing_dot", "", 1, 1, 1 / 8),
        (1, True, "unnamed", "", 1, 0, 1 / 8),
        (2, True, "dotless", "", 1, 0, 1.0),
    ]


def test_top_ten_unknown_signatures_are_ranked_by_file_count_then_signature(
    spark, source
):
    contents = {str(n): bytes([n]) for n in range(1, 12)} | {
        "0": b"",
        "jpeg": JPEG,
        "locked": None,
    }
    files = [file(n, "a", path) for n, path in enumerate(contents, 1)]
    files += [
        file(20, "a", "11"),
        file(21, "a.x", "10"),
        file(22, "a", "10", file_type=2),
    ]
    store = [
        {"location": path, "content": content} for path, content in contents.items()
    ]
    write_source(source, file_catalog=files, file_store=store)
    result = reporting.unknown_signatures(spark, source)
    assert values(result, "place", "signature", "n_files", "example_file_id") == [
        (1, "0B000000", 2, 11),
        (2, "00000000", 1, 12),
        *[(n + 2, f"0{n}000000", 1, n) for n in range(1, 9)],
    ]


def test_share_path_requires_server_and_share_name_and_preserves_case(spark, source):
    paths = [r"\\s\a", r"\\s\a\empty", r"\\s\a\locked", r"\\s\a\locked", r"\\S\a\empty"]
    paths += [None, "", r"\\s", r"\\s\\a", r"\\\a\b", r" \\s\a", "\\\\s\\a\nb\\c"]
    write_source(
        source,
        file_catalog=[file(n, "a", path) for n, path in enumerate(paths)],
        file_store=[
            {"location": r"\\s\a\empty", "content": b""},
            {"location": r"\\s\a\locked"},
        ],
    )
    assert values(reporting.unreadable_by_share(spark, source)) == [
        (r"\\S\a", 1, 1, 0, 1.0),
        (r"\\s\a", 4, 1, 2, 0.75),
        ("\\\\s\\a\nb", 1, 1, 0, 1.0),
        ("other", 6, 6, 0, 1.0),
    ]


def test_filename_of_196_utf16_units_is_fixable_and_197_blocks_document(spark, source):
    document_files = [
        (1, "😀" * 98, "jpeg"),
        (1, "a.jpg", "tiff"),
        (2, "😀" * 98 + "a", "jpeg"),
    ]
    document_files += [
        (3, "a", "tiff"),
        (3, "b", "png"),
        (3, "c", "gone"),
        (4, None, "jpeg"),
    ]
    files = [
        file(n, name, path, document_id=doc)
        for n, (doc, name, path) in enumerate(document_files)
    ]
    files += [
        file(8, "a", document_id=5, file_type=2),
        file(8, "a", document_id=5, workspace_id=2),
    ]
    documents = [{"workspace_id": 1, "document_id": n} for n in range(1, 6)]
    write_source(source, file_catalog=files, case_documents=documents)
    assert values(reporting.document_readiness(spark, source).drop("workspace_id")) == [
        (1, 2, 1, 1, "fixable", True),
        (2, 1, 1, 0, "blocked", False),
        (3, 3, 3, 1, "blocked", False),
        (4, 1, 0, 0, "ready", False),
        (5, 0, 0, 0, "no_images", False),
    ]


def test_backlog_rolling_window_spans_seven_calendar_days(spark, source):
    loads = [(0, "a"), (6, "a.jpg"), (7, "a"), (7, None), (7, "a.")]
    files = [
        file(n, name, added_on=make_timestamp(day * SECONDS_PER_DAY))
        for n, (day, name) in enumerate(loads)
    ]
    files += [
        file(8, "undated"),
        file(9, "a", file_type=0, added_on=make_timestamp(SECONDS_PER_DAY)),
    ]
    write_source(source, file_catalog=files)
    assert values(reporting.backlog_growth(spark, source)) == [
        (1, date(2025, 3, 9), 1, 1, 1, 1.0),
        (1, date(2025, 3, 15), 1, 0, 1, 0.5),
        (1, date(2025, 3, 16), 3, 1, 2, 0.25),
    ]


def test_faulty_load_run_requires_ten_images_and_ignores_non_images(spark, source):
    files = [file(2 * n, "a", document_id=n % 3 or None) for n in range(9)]
    files += [
        file(3, "a.txt", file_type=0, added_on=make_timestamp(0)),
        file(18, "", added_on=make_timestamp(9)),
    ]
    files += [
        file(19, None),
        *(file(n, "a") for n in range(20, 29)),
        file(29, "a", workspace_id=2),
    ]
    write_source(source, file_catalog=files)
    assert values(reporting.faulty_load_runs(spark, source)) == [
        (1, 0, 18, 10, 2, make_timestamp(9))
    ]
