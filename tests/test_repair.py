import errno
import os
import threading
import time
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dotmend import RepairOptions
from dotmend.functions.locations import build_mount_resolver
from dotmend.operators import renames
from dotmend.plans import repair
from dotmend.plans.changes import diff_catalog_snapshots
from dotmend.schema import CATALOG, HITS, QUARANTINE, STORE
from dotmend.sources import disk
from dotmend.sources.disk import read_headers
from dotmend.sources.warehouse import Target, Warehouse
from tests.support import (
    CONTENTS,
    JPEG,
    STORED_FILES,
    TIFF,
    list_data_files,
    append_source_files,
    file,
    frame,
    make_hit,
    job,
    read_published,
    stopped,
    values,
    write_source,
)

PAGE_EMOJI = "\U0001f4c4"

# (catalog row, expected filename after repair, expected quarantine reason)
CASES = [
    (file(1, "IMG1"), "IMG1.jpg", None),
    (file(2, "IMG2", "tiff", file_type=3), "IMG2.tif", None),
    (file(3, "IMG3", "png"), "IMG3.", None),
    (file(4, "IMG4", "empty"), "IMG4.", None),
    (file(5, "not an image", file_type=0), "not an image", None),
    (file(6, "not hit", document_id=3), "not hit", None),
    (file(7, "hit for a closed job", document_id=2), "hit for a closed job", None),
    (file(8, "other workspace", workspace_id=2), "other workspace", None),
    (file(9, "wrong.tif"), "wrong.tif", None),
    (file(10, ".hidden"), ".hidden", None),
    (file(11, "v1.2 scan"), "v1.2 scan", None),
    (file(12, None), None, None),
    (file(13, ""), ".jpg", None),
    (file(14, " O'Neil．"), " O'Neil．.jpg", None),
    (file(15, "x" * 196), "x" * 196 + ".jpg", None),
    (file(16, "x" * 197), "x" * 197, "name_too_long"),
    (file(17, PAGE_EMOJI * 98), PAGE_EMOJI * 98 + ".jpg", None),
    (file(18, PAGE_EMOJI * 99), PAGE_EMOJI * 99, "name_too_long"),
    (file(19, "IMG19", "gone"), "IMG19", "unreadable"),
    (file(20, "IMG20", "locked"), "IMG20", "unreadable"),
    (file(21, "IMG21", None), "IMG21", "unreadable"),
]
EXPECTED_NAMES = [(row["file_id"], name) for row, name, _ in CASES]
# Repairs that use all hits in a workspace also cover the file matched only by a closed job's search.
EXPECTED_NAMES_FOR_ALL_HITS = sorted(
    (dict(EXPECTED_NAMES) | {7: "hit for a closed job.jpg"}).items()
)
EXPECTED_FAILURES = [(row["file_id"], error) for row, _, error in CASES if error]


@pytest.fixture
def source(source):
    return write_source(
        source,
        workspaces=[{"workspace_id": 1, "is_active": True}, {"workspace_id": 2}],
        file_catalog=[row for row, _, _ in CASES],
        search_hits=[
            make_hit(),
            make_hit(),
            make_hit(2, search_id=2),
            make_hit(search_id=2, workspace_id=2),
        ],
        job_queue=[job(1), job(2, status=2), job(3, status=4, search_id=2)],
    )


def test_repair_is_atomic_and_idempotent(spark, source, target):
    with stopped():
        repair.repair_catalog(spark, source, target)
    assert not Warehouse(spark, target).has(CATALOG)
    for _ in range(2):
        assert (
            values(repair.repair_catalog(spark, source, target), "file_id", "filename")
            == EXPECTED_NAMES
        )
        assert (
            read_published(spark, target, QUARANTINE, "file_id", "error")
            == EXPECTED_FAILURES
        )
    diff_df = diff_catalog_snapshots(spark, source, target)
    assert set(values(diff_df, "difference")) == {"extension_added"}


def reference_repair(
    row: dict, hit_documents: set, options: RepairOptions
) -> str | None:
    """Return the expected filename for one row by applying the repair rules in plain Python."""
    name = row["filename"]
    content = CONTENTS.get(row["location"])
    is_eligible_type = row["file_type"] in (1, 3) or not options.images_only
    has_hit = (row["workspace_id"], row["document_id"]) in hit_documents
    if (
        name is None
        or "." in name
        or content is None
        or not (is_eligible_type and has_hit)
    ):
        return name
    fallback_suffix = "." if options.on_unknown == "dot" else ""
    new_name = name + {JPEG: ".jpg", TIFF: ".tif"}.get(content, fallback_suffix)
    return (
        new_name
        if len(new_name.encode("utf-16-le")) <= 2 * options.max_name_length
        else name
    )


IDS = st.integers(1, 2)
ROWS = st.builds(
    file,
    st.just(0),
    st.none() | st.text(f"aa.'{PAGE_EMOJI}", max_size=4),
    st.sampled_from([*CONTENTS, "gone", None]),
    workspace_id=IDS,
    document_id=IDS | st.none(),
    file_type=st.sampled_from([1, 3, 0, None]),
)
OPTIONS = st.builds(
    RepairOptions, st.booleans(), st.sampled_from(["dot", "keep"]), st.just(7)
)


@given(st.lists(ROWS, min_size=40, max_size=40), st.lists(st.tuples(IDS, IDS)), OPTIONS)
def test_repair_matches_reference_implementation(spark, rows, documents, options):
    rows = [row | {"file_id": n} for n, row in enumerate(rows)]
    hits = [
        make_hit(document, workspace_id=workspace) for workspace, document in documents
    ]
    input_dfs = (
        frame(spark, CATALOG, rows),
        frame(spark, HITS, hits),
        frame(spark, STORE, STORED_FILES),
    )
    expected = [
        row | {"filename": reference_repair(row, set(documents), options)}
        for row in rows
    ]
    repaired_df = renames.repair_catalog(*input_dfs, options).catalog
    assert values(repaired_df) == values(frame(spark, CATALOG, expected))


def test_file_is_removed_from_quarantine_once_readable(spark, source, target):
    assert (
        values(repair.quarantine_errors(spark, source, target), "file_id", "error")
        == EXPECTED_FAILURES
    )
    append_source_files(source, file_store=[{"location": "gone", "content": TIFF}])
    assert values(repair.quarantine_errors(spark, source, target), "file_id") == [
        16,
        18,
        20,
        21,
    ]


def test_keep_unknown_preserves_filenames_and_quarantines_once(spark, source, target):
    for _ in range(2):
        repair.repair_keep_unknown(spark, source, target)
    unknown = [(3, "unknown_type"), (4, "unknown_type")]
    assert (
        read_published(spark, target, QUARANTINE, "file_id", "error")
        == unknown + EXPECTED_FAILURES
    )
    assert "IMG3" in read_published(spark, target, CATALOG, "filename")


def test_follow_up_repairs_fix_trailing_dots_and_wrong_extensions(
    spark, source, target
):
    repair.repair_catalog(spark, source, target)
    repair.repair_trailing_dots(spark, source, target)
    repair.repair_wrong_extensions(spark, source, target)
    corrected = {3: "IMG3.png", 9: "wrong.jpg", 10: ".hidden.jpg", 11: "v1.2 scan.jpg"}
    assert (
        dict(read_published(spark, target, CATALOG, "file_id", "filename"))
        == dict(EXPECTED_NAMES) | corrected
    )
    failures = read_published(spark, target, QUARANTINE, "file_id", "error")
    assert failures == [(4, "unknown_type"), *EXPECTED_FAILURES]


def test_repair_preserves_extra_catalog_columns(spark, source, target):
    tables = Target(spark, source, target)
    tables.publish(
        {CATALOG: tables.read(CATALOG).withColumn("error", F.col("file_id") * 2)}
    )
    repaired_df = repair.repair_catalog(spark, source, target)
    assert repaired_df.columns == [*CATALOG.columns, "error"]
    assert values(repaired_df, "file_id", "filename", "error") == [
        (n, s, 2 * n) for n, s in EXPECTED_NAMES
    ]


def test_other_tenant_partitions_are_not_read_or_overwritten(spark, source, target):
    assert repair.repair_active_workspaces(
        spark, source, target, workspace_ids=[]
    ).isEmpty()
    [other_tenant_file] = Path(target).glob("file_catalog/*/workspace_id=2/*.parquet")
    content = other_tenant_file.read_bytes()
    # Corrupt the file so that any read of this tenant's partition fails.
    other_tenant_file.write_bytes(b"not parquet")
    repaired_df = repair.repair_active_workspaces(spark, source, target)
    expected = [
        row for row in EXPECTED_NAMES_FOR_ALL_HITS if row[1] != "other workspace"
    ]
    assert values(repaired_df, "file_id", "filename") == expected

    other_tenant_file.write_bytes(content)
    assert list(Path(target).glob("file_catalog/*/workspace_id=2/*.parquet")) == [
        other_tenant_file
    ]
    assert (
        read_published(spark, target, CATALOG, "file_id", "filename")
        == EXPECTED_NAMES_FOR_ALL_HITS
    )


def test_unpartitioned_catalog_is_partitioned_and_repaired_in_one_write(
    spark, source, target
):
    repair.repair_active_workspaces(spark, source, target)
    assert len(list(Path(target).glob("file_catalog/*"))) == 1
    assert (
        read_published(spark, target, CATALOG, "file_id", "filename")
        == EXPECTED_NAMES_FOR_ALL_HITS
    )


def test_first_run_reads_and_writes_only_selected_partitions(spark, tmp_path, target):
    source = str(tmp_path / "by workspace")
    catalog_df = frame(spark, CATALOG, [file(1, "a"), file(1, "b", workspace_id=0)])
    catalog_df.write.parquet(
        f"{source}/file_catalog.parquet", partitionBy="workspace_id"
    )
    hits = [make_hit(), make_hit(workspace_id=0)]
    active_workspaces = [{"workspace_id": 1, "is_active": True}]
    append_source_files(
        source, workspaces=active_workspaces, search_hits=hits, file_store=STORED_FILES
    )
    [other_tenant_file] = list_data_files(source, "file_catalog.parquet/workspace_id=0")
    content = other_tenant_file.read_bytes()
    # Corrupt the file so that any read of this tenant's partition fails.
    other_tenant_file.write_bytes(b"not parquet")
    repaired_df = repair.repair_active_workspaces(spark, source, target)
    assert (
        values(repaired_df, "filename") == ["a.jpg"]
        and repaired_df.dtypes == catalog_df.dtypes
    )
    assert [path.parent.name for path in list_data_files(target, "file_catalog")] == [
        "workspace_id=1"
    ]

    other_tenant_file.write_bytes(content)
    assert read_published(spark, target, CATALOG, "filename") == ["a.jpg", "b"]
    repair.repair_active_workspaces(spark, source, target, workspace_ids=[0])
    assert read_published(spark, target, CATALOG, "filename") == ["a.jpg", "b.jpg"]


def test_repair_accepts_partition_column_inferred_as_int(spark, tmp_path):
    frame(spark, CATALOG, [file(1, "a")]).write.parquet(
        f"{tmp_path}/c", partitionBy="workspace_id"
    )
    catalog_df = spark.read.parquet(f"{tmp_path}/c")
    hits_df = frame(spark, HITS, [make_hit()])
    repaired_df = renames.repair_catalog(
        catalog_df, hits_df, frame(spark, STORE, STORED_FILES)
    ).catalog
    assert dict(catalog_df.dtypes)["workspace_id"] == "int" and values(
        repaired_df, "filename"
    ) == ["a.jpg"]


def test_filename_correction_does_not_duplicate_extension(spark, tmp_path):
    corrected = {
        "a.jpg.": "a.jpg",
        "b.JPEG.tif": "b.JPEG",
        "c.jpg ": "c.jpg",
        "d.tif\n": "d.jpg",
    }
    source = write_source(
        str(tmp_path / "s"), file_catalog=list(map(file, range(4), corrected))
    )
    result_df = repair.repair_wrong_extensions(spark, source)
    assert dict(values(result_df, "old_filename", "new_filename")) == corrected


def test_collisions_are_resolved_with_file_id_suffix_and_fewest_underscores(
    spark, tmp_path, target
):
    names = [
        "a",
        "A",
        "a_1.JPG",
        "a__1",
        "b",
        PAGE_EMOJI * 98,
        PAGE_EMOJI * 98,
        "c",
        "c_",
        "c_",
        "c__9.jpg",
    ]
    files = [
        *map(file, range(1, 12), names),
        file(12, "b", document_id=2),
        file(13, "c", "gone"),
    ]
    source = write_source(
        str(tmp_path / "s"), file_catalog=files, search_hits=[make_hit(), make_hit(2)]
    )
    resolved = {1: "a___1.jpg", 2: "A_2.jpg", 9: "c___9.jpg", 10: "c__10.jpg"}
    resolved |= {6: f"{PAGE_EMOJI * 97}_6.jpg", 7: f"{PAGE_EMOJI * 97}_7.jpg"}
    result_df = repair.resolve_rename_collisions(spark, source, target)
    assert dict(values(result_df, "file_id", "new_filename")) == resolved
    assert repair.resolve_rename_collisions(spark, source, target).isEmpty()
    other_names = {
        3: "a_1.JPG",
        4: "a__1.jpg",
        5: "b.jpg",
        8: "c.jpg",
        11: "c__9.jpg",
        12: "b.jpg",
    }
    published_names = dict(
        read_published(spark, target, CATALOG, "file_id", "filename")
    )
    assert published_names == resolved | other_names | {13: "c"}
    assert read_published(spark, target, QUARANTINE, "file_id", "error") == [
        (13, "unreadable")
    ]


def test_disk_repair_matches_file_store_repair_without_modifying_files(
    spark, source, target, tmp_path
):
    share = tmp_path / "share"
    (share / "locked").mkdir(parents=True)
    contents = {
        share / name: content
        for name, content in CONTENTS.items()
        if content is not None
    }
    for path, content in contents.items():
        path.write_bytes(content)
        path.chmod(0o444)

    def resolve_path(location):
        return build_mount_resolver({r"\\h\s": str(share)})(
            F.concat(F.lit("\\\\h\\s\\"), location)
        )

    repaired_df = repair.repair_catalog(
        spark, source, target, RepairOptions(locate=resolve_path)
    )
    assert values(repaired_df, "file_id", "filename") == EXPECTED_NAMES
    assert (
        read_published(spark, target, QUARANTINE, "file_id", "error")
        == EXPECTED_FAILURES
    )
    assert {
        path: path.read_bytes() for path in share.iterdir() if path.is_file()
    } == contents

    result_df = repair.repair_from_disk(
        spark, source, options=RepairOptions(locate=resolve_path)
    )
    assert values(
        result_df.where("file_id IN (1, 2, 4, 5, 16, 19)").drop("workspace_id")
    ) == [
        (1, "FFD8FFE000104A46", "IMG1.jpg", None),
        (2, "49492A0008000000", "IMG2.tif", None),
        (4, "0000000000000000", "IMG4.", None),
        (16, "FFD8FFE000104A46", None, "name_too_long"),
        (19, None, None, "unreadable"),
    ]


def test_read_headers_returns_null_only_for_unreadable_paths(spark, tmp_path):
    for name in "_skipped by Spark", ".hidden", "100% odd", "huge":
        (tmp_path / name).write_bytes(JPEG)
    os.truncate(tmp_path / "huge", 2**33)
    os.mkfifo(tmp_path / "pipe")
    expected = {
        f"{tmp_path}/_skipped by Spark": JPEG[:8],
        f"{tmp_path}/huge": JPEG[:8],
        f"file:{tmp_path}/.hidden": JPEG[:8],
        f"file://{tmp_path}/100% odd": JPEG[:8],
        f"file://{tmp_path}/absent": None,
        f"file://{tmp_path}": None,
        "gopher://host/file": None,
        f"{tmp_path}/pipe": None,
        f"{tmp_path}/{'x' * 5000}": None,
        f"{tmp_path}/\0": None,
        "": None,
        None: None,
    }
    paths_df = spark.createDataFrame([(path,) for path in expected] * 2, "path string")
    headers = values(read_headers(paths_df, F.col("path")))
    assert len(headers) == 2 * len(expected) and dict(headers) == expected


@pytest.mark.parametrize("n_failures", [2, 9])
def test_header_reader_retries_timeouts_and_raises_when_retries_are_exhausted(
    tmp_path, monkeypatch, n_failures
):
    (tmp_path / "scan").write_bytes(JPEG)
    real_open = os.open
    failures = [OSError(errno.ETIMEDOUT, "timed out")] * n_failures

    def flaky_open(*args):
        if failures:
            raise failures.pop()
        return real_open(*args)

    def read_header():
        with monkeypatch.context() as patch:
            patch.setattr(disk, "RETRY_SECONDS", (0, 0))
            reader = disk._make_header_reader_udf(8, 1).func
            patch.setattr(os, "open", flaky_open)
            return reader(pa.array([f"{tmp_path}/scan"])).to_pylist()

    if n_failures == 2:
        assert read_header() == [JPEG[:8]]
    else:
        pytest.raises(TimeoutError, read_header)


@pytest.mark.parametrize("wait", [0, 0.05])
def test_header_reader_uses_threads_only_for_slow_reads(tmp_path, monkeypatch, wait):
    contents = {tmp_path / str(n): bytes([n]) for n in range(60)}
    for path, content in contents.items():
        path.write_bytes(content)
    real_open, thread_ids = os.open, set()

    def open_with_delay(*args):
        thread_ids.add(threading.get_ident())
        time.sleep(wait)
        return real_open(*args)

    with monkeypatch.context() as patch:
        patch.setattr(disk, "PATIENCE_SECONDS", 1, raising=False)
        reader = disk._make_header_reader_udf(8, 4).func
        patch.setattr(os, "open", open_with_delay)
        headers = reader(pa.array([str(path) for path in contents]))
    assert headers.to_pylist() == list(contents.values())
    assert (thread_ids == {threading.get_ident()}) == (wait == 0)


def test_repair_from_disk_requires_locate_option(spark, source):
    with pytest.raises(ValueError, match="locate"):
        repair.repair_from_disk(spark, source)
