"""Hand-written tests for which documents and files a search selects for repair."""

from datetime import date

from dotmend.plans import repair, search
from dotmend.schema import CATALOG, QUARANTINE
from tests.support import file, make_hit, job, read_published, values, write_source


def make_document(document_id, **fields) -> dict:
    return {"workspace_id": 1, "document_id": document_id} | fields


def make_saved_search(search_id, **fields) -> dict:
    return {"workspace_id": 1, "search_id": search_id} | fields


def test_search_criteria_match_literally_include_bounds_and_reject_nulls(spark, source):
    jan_1, jan_2 = date(2025, 1, 1), date(2025, 1, 2)
    documents = [
        make_document(1, custodian="a", doc_kind="mail", title="5%_x", doc_date=jan_1),
        make_document(2, custodian="a ", doc_kind="Mail", title="50 x", doc_date=jan_2),
        make_document(3),
        make_document(4, workspace_id=2),
    ]
    searches = [
        make_saved_search(1),
        make_saved_search(2, custodian="a"),
        make_saved_search(3, title_text="5%_"),
        make_saved_search(4, title_text=""),
        make_saved_search(5, dated_from=jan_2, dated_to=jan_2),
        make_saved_search(6, dated_from=jan_2, dated_to=jan_1),
        make_saved_search(7, doc_kind="mail", dated_from=jan_2),
    ]
    write_source(source, case_documents=documents, saved_searches=searches)
    hits = values(
        search.evaluate_saved_searches(spark, source), "search_id", "document_id"
    )
    assert hits == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (4, 1), (4, 2), (5, 2)]


def test_attachment_traversal_finds_min_depth_with_cycles_and_missing_parents(
    spark, source
):
    parents = {1: 6, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 10: 9, 11: 10, 12: 12}
    write_source(
        source,
        case_documents=[
            make_document(n, parent_id=parent) for n, parent in parents.items()
        ]
        + [make_document(20, parent_id=1, workspace_id=2)],
        search_hits=[
            make_hit(1),
            make_hit(1),
            make_hit(5),
            make_hit(9, 2),
            make_hit(11, 3),
            make_hit(12, 3),
        ],
        file_catalog=[file(1, "a", document_id=4), file(2, "a.jpg", document_id=4)],
    )
    assert values(
        search.scope_with_attachments(spark, source).drop("workspace_id")
    ) == [
        *[
            (1, 1, 0, 0),
            (1, 2, 1, 0),
            (1, 3, 2, 0),
            (1, 4, 3, 1),
            (1, 5, 0, 0),
            (1, 6, 1, 0),
        ],
        *[(2, 9, 0, 0), (2, 10, 1, 0), (2, 11, 2, 0)],
        *[(3, 11, 0, 0), (3, 12, 0, 0)],
    ]


def test_repair_uses_only_saved_searches_of_open_jobs(spark, source, target):
    kinds = {1: "mail", 2: "memo", 3: "none", 4: "mail"}
    write_source(
        source,
        case_documents=[make_document(n, doc_kind=kinds[n]) for n in (1, 2)],
        saved_searches=[
            make_saved_search(n, doc_kind=kind) for n, kind in kinds.items()
        ],
        job_queue=[job(n, 4 if n == 2 else 0, search_id=n) for n in kinds],
        file_catalog=[
            file(1, "a", "tiff"),
            file(2, "b", "gone"),
            file(3, "c", document_id=2),
        ],
    )
    outcomes = values(repair.repair_from_saved_searches(spark, source, target))
    assert outcomes == [(1, 1, "a", "a.tif", None), (1, 2, "b", None, "unreadable")]
    assert read_published(spark, target, CATALOG, "filename") == ["a.tif", "b", "c"]
    assert read_published(spark, target, QUARANTINE, "file_id") == [2]


def test_repair_all_file_types_includes_null_type_and_skips_files_without_hits(
    spark, source, target
):
    files = [
        file(1, "a"),
        file(2, "b", "tiff", file_type=0),
        file(3, "c", "png", file_type=None),
    ]
    files += [
        file(4, "d", "locked", file_type=0),
        file(5, "e", file_type=0, document_id=2),
    ]
    write_source(source, file_catalog=files, search_hits=[make_hit(), make_hit()])
    for _ in range(2):
        names = values(repair.repair_all_file_types(spark, source, target), "filename")
        assert names == ["a.jpg", "b.tif", "c.", "d", "e"]
