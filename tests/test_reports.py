"""Hand-written edge cases for the exact (non-approximate) reports."""

from dotmend.plans import changes, learning, reporting
from tests.support import (
    PNG,
    STORED_FILES,
    make_timestamp,
    make_change,
    file,
    make_hit,
    job,
    make_report,
    make_request,
    values,
    write_source,
)


def test_job_turnaround_ends_run_at_completion_and_breaks_ties_by_report_id(
    spark, source
):
    reports = [
        make_report(1, 10, status=2),
        *[make_report(2, 20.5, status=4, error_text="")] * 2,
        make_report(3, 20.5, status=2),
        make_report(4, 5, status=4, job_id=2),
        make_report(5, 5, status=4, job_id=None),
    ]
    requests = [
        make_request(1, 1, 10),
        make_request(2, 1, 15),
        make_request(3, 1, 20.5),
        make_request(4, 2, 5.000001),
    ]
    write_source(source, worker_reports=reports, job_requests=requests)
    assert values(reporting.job_turnaround(spark, source)) == [
        (
            1,
            1,
            1,
            make_timestamp(10),
            make_timestamp(10),
            make_timestamp(20.5),
            2,
            1,
            10.5,
        ),
        (1, 1, 2, make_timestamp(20.5), make_timestamp(20.5), None, 1, 0, None),
        (1, 2, 1, None, make_timestamp(5), make_timestamp(5), 1, 0, None),
    ]


def test_completion_releases_job_key_for_one_request_at_same_timestamp(spark, source):
    request_times = {1: 0, 2: 5, 3: 10, 4: 10, 5: 11}
    requests = [
        make_request(n, 1, time, search_id=None if n == 3 else n)
        for n, time in request_times.items()
    ]
    reports = [
        make_report(1, 10, status=4),
        make_report(2, 3, status=2),
        make_report(3, 3, status=4, job_id=2),
    ]
    write_source(source, job_requests=requests * 2, worker_reports=reports)
    assert values(
        reporting.replay_request_log(spark, source).drop("workspace_id", "job_id")
    ) == [
        (1, True, 1, 1),
        (2, False, 1, 1),
        (3, True, 3, None),
        (4, False, 3, None),
        (5, False, 3, None),
    ]


def test_double_claims_exclude_adjacent_and_same_worker_calls(spark, source):
    def make_call(report_id, start, end, worker_id, **fields):
        elapsed_ms = round(1000 * (end - start))
        return make_report(
            report_id, end, worker_id=worker_id, elapsed_ms=elapsed_ms, **fields
        )

    calls = [
        make_call(5, 0, 10, 1),
        make_call(2, 10, 20, 2),
        make_call(3, 12, 14, 2),
        make_call(1, 19.999, 30, 3, error_text="failed"),
        make_call(4, 5, 5, 4),
        make_call(6, 0, 30, 5, job_id=2),
        make_call(7, 0, 1, 6),
    ]
    write_source(source, worker_reports=calls * 2)
    assert values(reporting.double_claimed_jobs(spark, source)) == [
        (1, 2, 1, 1, 3, 2, make_timestamp(19.999), make_timestamp(20)),
        (5, 7, 1, 1, 1, 6, make_timestamp(0), make_timestamp(1)),
    ]


def test_open_job_overlap_counts_shared_extensionless_images(spark, source):
    files = [
        file(n, "a", document_id=document) for n, document in enumerate([1, 1, 2, 3])
    ]
    files += [file(8, "a.jpg", document_id=4), file(9, "a", document_id=2, file_type=0)]
    write_source(
        source,
        file_catalog=files,
        search_hits=[
            make_hit(1),
            make_hit(1),
            make_hit(2),
            make_hit(4),
            make_hit(2, 2),
            make_hit(3, 2),
            make_hit(4, 3),
        ],
        job_queue=[
            job(1),
            job(2, 2),
            job(3, search_id=2),
            job(4, 5),
            job(5, search_id=3),
        ],
    )
    expected_pairs = [(1, 1, 2, 3, 1.0), (1, 1, 3, 1, 0.25), (1, 2, 3, 1, 0.25)]
    assert values(reporting.overlapping_jobs(spark, source)) == expected_pairs


def test_filename_history_keeps_zero_duration_versions_and_opens_new_version_on_reinsert(
    spark, source
):
    change_log = [
        make_change(1, 1, 1, "a"),
        make_change(3, 2, 1, "c"),
        make_change(2, 2, 1, "b"),
        make_change(4, 3, 1, kind="delete"),
        make_change(5, 4, 1, "c", kind="insert"),
        make_change(6, 1, 2, None, kind="insert"),
        make_change(7, 2, 2, None),
    ]
    write_source(
        source,
        file_catalog=[file(1, "a"), file(3, "z")],
        catalog_changes=change_log * 2,
    )
    assert values(changes.filename_history(spark, source).drop("workspace_id")) == [
        (1, 1, "a", None, make_timestamp(2)),
        (1, 2, "b", make_timestamp(2), make_timestamp(2)),
        (1, 3, "c", make_timestamp(2), make_timestamp(3)),
        (1, 4, "c", make_timestamp(4), None),
        (2, 1, None, make_timestamp(1), None),
        (3, 1, "z", None, None),
    ]


def test_rename_collisions_are_per_document_and_ignore_only_ascii_case(spark, source):
    files = [
        *map(file, range(1, 5), "aAéÉ"),
        file(5, "A.JPG", file_type=0),
        file(6, "a", "gone"),
    ]
    files += [
        file(7, "a", "tiff"),
        file(8, "a", document_id=2),
        file(9, None),
        file(10, None),
    ]
    write_source(source, file_catalog=files, search_hits=[make_hit(), make_hit(2)])
    collisions = values(
        reporting.rename_collisions(spark, source).drop("workspace_id", "document_id")
    )
    assert collisions == [(1, "a.jpg", 2, 2), (2, "A.jpg", 2, 1)]


def test_signature_requires_20_examples_and_95_percent_agreement(spark, source):
    names_by_content = {
        "AA01": ["a.few"] * 19 + ["unnamed"],
        "BB01FF": ["a.JPEG"] * 19 + ["a.odd", "unnamed", "bare."],
        "CC01": ["a.mixed"] * 37 + ["a.odd"] * 2,
        "DD0101": ["a.one"] * 20,
        "DD0102": ["a.two"] * 20,
        "EE": ["a.short"] * 20,
    }
    rows = [
        (name, content)
        for content in names_by_content
        for name in names_by_content[content]
    ]
    write_source(
        source,
        file_catalog=[file(n, *row) for n, row in enumerate(rows)],
        file_store=[
            {"location": content, "content": bytes.fromhex(content)}
            for content in names_by_content
        ],
    )
    assert values(learning.discover_signatures(spark, source)) == [
        ("BB01", "jpg", 20, 19, 1),
        ("DD0101", "one", 20, 20, 0),
        ("DD0102", "two", 20, 20, 0),
    ]


def test_learned_signatures_apply_only_when_no_builtin_signature_matches(spark, source):
    examples = [file(n, "a.png", "png") for n in range(100, 120)]
    examples += [file(n, "a.wrong", "jpeg") for n in range(200, 220)]
    extensionless = [
        file(1, "a", "other png"),
        file(2, "b"),
        file(3, "c", "empty"),
        file(4, "d", "gone"),
    ]
    store = [*STORED_FILES, {"location": "other png", "content": PNG[:4]}]
    write_source(
        source,
        file_catalog=examples + extensionless,
        file_store=store,
        search_hits=[make_hit()],
    )
    assert values(
        learning.repair_with_learned_signatures(spark, source).drop("workspace_id")
    ) == [
        (1, "a", "a.png", None),
        (2, "b", "b.jpg", None),
        (3, "c", None, "unknown_type"),
        (4, "d", None, "unreadable"),
    ]


def test_relocation_is_proposed_only_for_one_to_one_matches(spark, source):
    cataloged = [
        (r"s\one", 1),
        (r"s\one", 2),
        (r"s\two", 1),
        (r"s\rival", 1),
        (r"t\rival", 2),
    ]
    cataloged += [
        (r"s\case", 1),
        (r"s\null", None),
        ("s\\", 1),
        (r"s\used", 1),
        ("used", 1),
        ("", 1),
    ]
    scanned = [
        (r"x\one", 1),
        (r"x\one", 1),
        (r"x\one", 2),
        (r"y\one", 3),
        (r"x\two", 1),
        ("two", 1),
    ]
    scanned += [
        (r"x\rival", 1),
        (r"x\rival", 2),
        (r"x\CASE", 1),
        (r"x\null", None),
        ("x\\", 1),
    ]
    write_source(
        source,
        file_catalog=[
            file(n, "a", path, size_bytes=size)
            for n, (path, size) in enumerate(cataloged)
        ],
        file_store=[{"location": "used", "size_bytes": 1}],
        share_scan=[{"location": path, "size_bytes": size} for path, size in scanned],
    )
    assert values(reporting.relocate_missing_files(spark, source)) == [
        ("s\\", 1, 0, "not_found", None),
        (r"s\case", 1, 0, "not_found", None),
        (r"s\null", 1, 0, "not_found", None),
        (r"s\one", 2, 1, "proposed", r"x\one"),
        (r"s\rival", 1, 1, "ambiguous", None),
        (r"s\two", 1, 2, "ambiguous", None),
        (r"s\used", 1, 0, "not_found", None),
        (r"t\rival", 1, 1, "ambiguous", None),
    ]
