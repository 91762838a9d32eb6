"""A small platform dataset in which nearly every row is an edge case.

All values are synthetic. They are sampled from small pools to produce key collisions across
workspaces, timestamp ties, duplicate rows, and skew toward one job, document, file and location.
"""

import random
from datetime import date

from tests.support import EXIF, JPEG, PNG, TIFF, make_timestamp

EXTENSIONLESS_NAMES = [
    *[
        "a",
        "A",
        "b",
        "",
        " a ",
        "NULL",
        "O'Neil",
        'say "x", y',
        "two\nlines",
        "back\\slash",
    ],
    *["cr\r", "cr\r\nlf", "wide．stop", "É", "é", "é", "100%_"],
    *["x" * n for n in (196, 197, 199, 200, 201)],
    *["\U0001f4c4" * n for n in (98, 99, 101)],
]
DOTTED_NAMES = [
    *[
        "a.jpg",
        "A.JPG",
        "a.JPEG",
        "a.tif",
        "b.tiff",
        "a.png",
        "a.jpg ",
        "a.tif.bak",
        "a.É",
    ],
    *["a.", ".", "a..", ".hidden", "v1.2 scan", "a.\n", "a.jpg\n"],
    *["x" * n + "." for n in (197, 201)],
]
NAMES = [None, *EXTENSIONLESS_NAMES, *EXTENSIONLESS_NAMES[:3] * 4, *DOTTED_NAMES]

CONTENTS = [
    *[
        JPEG,
        TIFF,
        JPEG,
        TIFF,
        EXIF,
        PNG,
        None,
        b"",
        b"\0" * 9,
        JPEG[:3],
        JPEG[:4],
        b"\0" + JPEG,
    ],
    *[b"II*", b"II*\xff", b"II+", b"II+\0", b"MM\0*", b"%PDF-1.4", b"I"],
]
STORED_LOCATIONS = [
    rf"\\host{n % 2}\Share{n % 3}\{n}" for n in range(len(CONTENTS) - 3)
]
STORED_LOCATIONS += ["", "\\\\host0\\s\\" + "y" * 2000, "\\\\host\nx\\share"]
LOCATIONS = [
    *STORED_LOCATIONS,
    *STORED_LOCATIONS[:2] * 6,
    None,
    "gone",
    STORED_LOCATIONS[0].upper(),
    r"\\host",
    "\\\\host\\",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, respecting the platform's unique keys."""
    rng = random.Random(seed)

    def sample_rows(n, key_columns, with_duplicates=False, **pools):
        rows = (
            {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(n)
        )
        rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        if with_duplicates:
            rows += rng.choices(rows, k=len(rows) // 4) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    workspaces = [1, 1, 1, 2, -3, 2**40]
    documents = [*range(1, 25), *[1] * 10]
    file_ids = [*range(-5, 120), 2**62]
    jobs = [*range(1, 14), *[1] * 6]
    searches = [1, 1, 2, 3, 4, 5]
    log_ids = range(10**10, 10**10 + 5000)
    timestamps = [
        make_timestamp(s)
        for s in (-3600, -1, 0, 0, 0.000001, 1, 2, 2.5, 60, 3600, 86400, 7 * 86400)
    ]
    dates = [
        None,
        date(1970, 1, 1),
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2024, 2, 29),
    ]
    sizes = [None, -1, 0, 7, 7, 7, 2**40]
    custodians = [None, "Ann", "ANN", "Ann "]
    doc_kinds = [None, "mail", "scan", "fax", "Scan"]
    catalog_pools = {
        "workspace_id": workspaces,
        "file_id": file_ids,
        "document_id": [*documents, None, 99],
        "file_type": [1, 1, 1, 3, 3, 0, None],
        "filename": NAMES,
        "location": LOCATIONS,
        "size_bytes": sizes,
        "added_on": [*timestamps, None],
    }
    catalog = sample_rows(400, ["workspace_id", "file_id"], **catalog_pools)
    # Add a faulty load, and enough correctly named files of one format to infer its signature.
    catalog += [
        row
        | {
            "workspace_id": 1,
            "file_id": 200 + 2 * n,
            "filename": rng.choice(EXTENSIONLESS_NAMES),
        }
        for n, row in enumerate(catalog[:30])
    ] + [
        row
        | {
            "workspace_id": 2,
            "file_id": 200 + n,
            "filename": "p.PNG",
            "location": STORED_LOCATIONS[5],
        }
        for n, row in enumerate(catalog[:150])
    ]

    worklist = sample_rows(
        300,
        ["workspace_id", "job_id", "file_id"],
        with_duplicates=True,
        workspace_id=workspaces,
        job_id=jobs,
        file_id=file_ids[:40],
        filename=NAMES[1:],
        location=[*STORED_LOCATIONS, "gone"],
        status=[0, 0, 0, 1, 3, 3, 4, 5, 2, 9],
        error=[None, None, "unreadable"],
    )
    catalog_by_key = {(row["workspace_id"], row["file_id"]): row for row in catalog}
    for item in worklist:
        catalog_row = catalog_by_key.get((item["workspace_id"], item["file_id"]), {})
        if catalog_row.get("filename") is not None and item["job_id"] % 3:
            suffix = (
                ".jpg"
                if item["status"] == 3 and "." not in catalog_row["filename"]
                else ""
            )
            item.update(
                filename=catalog_row["filename"] + suffix,
                location=catalog_row["location"] or "",
            )

    tenants = [
        (1, "one", True),
        (2, None, False),
        (-3, "", None),
        (7, "no files", True),
    ]
    return {
        "workspaces": [
            {"workspace_id": key, "workspace_name": name, "is_active": active}
            for key, name, active in tenants
        ],
        "file_catalog": catalog,
        "file_store": [
            {"location": location, "content": content, "size_bytes": rng.choice(sizes)}
            for location, content in [
                *zip(STORED_LOCATIONS, CONTENTS),
                ("orphan", JPEG),
            ]
        ],
        "case_documents": sample_rows(
            150,
            ["workspace_id", "document_id"],
            workspace_id=workspaces,
            document_id=documents,
            parent_id=[*range(1, 27), None, None, None],
            custodian=custodians,
            doc_kind=doc_kinds,
            title=[None, "", "RE: a", " RE: a", "re: a", "100%", "a_b", "axb"],
            doc_date=dates,
        ),
        "saved_searches": sample_rows(
            30,
            ["workspace_id", "search_id"],
            workspace_id=workspaces,
            search_id=[1, 2, 5, 6, 7],
            custodian=[None] * 6 + custodians,
            doc_kind=[None] * 6 + doc_kinds,
            title_text=[None, None, None, "", "%", "_", "RE"],
            dated_from=[None] * 4 + dates,
            dated_to=[None] * 4 + dates,
        ),
        "search_hits": sample_rows(
            110,
            ["workspace_id", "search_id", "document_id", "fetched_at"],
            with_duplicates=True,
            workspace_id=workspaces,
            search_id=searches,
            document_id=[*documents, 99],
            fetched_at=[*timestamps, None],
        ),
        "job_queue": sample_rows(
            50,
            ["workspace_id", "job_id"],
            workspace_id=workspaces,
            job_id=jobs,
            search_id=[*searches, 6, 8, None],
            status=[0, 0, 2, 2, 2, 1, 4, 5],
            owner_id=[None, 1, 2],
            created_on=timestamps,
            last_modified_on=timestamps,
        ),
        "job_worklist": worklist,
        "job_requests": sample_rows(
            150,
            ["request_id"],
            with_duplicates=True,
            request_id=log_ids,
            workspace_id=workspaces,
            job_id=jobs,
            search_id=[*searches, 8, None],
            requested_at=timestamps,
        ),
        "worker_reports": sample_rows(
            300,
            ["report_id"],
            with_duplicates=True,
            report_id=log_ids,
            worker_id=[1, 1, 2, 3],
            workspace_id=[*workspaces, None],
            job_id=[*jobs, None],
            status=[2, 2, 4, None],
            batch_files=[None, -1, 0, 10, 5000, 5000],
            elapsed_ms=[None, -5, 0, 1, 1000, 1000, 2000, 59_000, 10**9],
            error_text=[None, None, None, "", "failed"],
            reported_at=timestamps,
        ),
        "catalog_changes": sample_rows(
            250,
            ["change_id"],
            with_duplicates=True,
            change_id=log_ids,
            change_kind=["insert", "update", "update", "delete", "DELETE"],
            changed_at=timestamps,
            **catalog_pools | {"file_id": [*range(100, 140), *[100] * 20]},
        ),
        "share_scan": sample_rows(
            14,
            ["entry_id"],
            entry_id=log_ids,
            location=[
                "a\\gone",
                "b\\gone",
                "a\\GONE",
                "a\\0",
                "a\\host",
                "a\\",
                "",
                STORED_LOCATIONS[0],
            ],
            size_bytes=sizes,
        ),
    }
