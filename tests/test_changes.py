from dotmend.plans import changes
from dotmend.schema import CATALOG, QUARANTINE, RENAMES
from dotmend.sources.warehouse import Warehouse
from tests.support import (
    make_change,
    append_source_files,
    file,
    make_hit,
    read_published,
    stopped,
    values,
    write_source,
)


def test_interrupted_merge_preserves_previous_snapshot(spark, source, target):
    write_source(
        source, file_catalog=[file(1, "a")], catalog_changes=[make_change(1, 0, 2, "b")]
    )
    changes.merge_catalog_changes(spark, source, target)
    append_source_files(source, catalog_changes=[make_change(2, 1, 1, kind="delete")])
    with stopped():
        changes.merge_catalog_changes(spark, source, target)
    assert read_published(spark, target, CATALOG, "filename") == ["a", "b"]
    assert values(changes.merge_catalog_changes(spark, source, target), "filename") == [
        "b"
    ]


def test_incremental_repair_applies_newer_changes_and_hits(spark, source, target):
    initial_changes = [make_change(n, 10, n, name) for n, name in enumerate("abc", 1)]
    initial_changes += [
        make_change(4, 10, 4, "d", location="gone"),
        make_change(5, 10, 5, "e", document_id=2),
    ]
    write_source(source, catalog_changes=initial_changes, search_hits=[make_hit()])

    def run_repair():
        result = changes.incremental_repair(spark, source, target)
        return (
            values(result, "change_id", "new_filename"),
            Warehouse(spark, target).version,
        )

    assert (
        run_repair()
        == run_repair()
        == ([(1, "a.jpg"), (2, "b.jpg"), (3, "c.jpg"), (4, None)], 1)
    )
    assert read_published(spark, target, QUARANTINE, "filename") == ["d"]

    late = make_change(6, 5, 1, "older")
    deleted = make_change(7, 20, 2, kind="delete")
    renamed = make_change(8, 20, 3, "c.pdf")
    moved = make_change(9, 20, 4, "d", location="tiff")
    append_source_files(
        source,
        catalog_changes=[late, deleted, renamed, moved],
        search_hits=[make_hit(2)],
    )
    assert (
        run_repair() == run_repair() == ([(1, "a.jpg"), (5, "e.jpg"), (9, "d.tif")], 2)
    )
    assert read_published(spark, target, RENAMES, "new_filename") == [
        "a.jpg",
        "d.tif",
        "e.jpg",
    ]
    assert read_published(spark, target, QUARANTINE) == []
