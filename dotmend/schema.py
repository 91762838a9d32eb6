"""Table definitions for the document platform: schemas, keys and status codes.

Document, file, search and job ids are only unique within a workspace (tenant), so every key starts
with ``workspace_id``. Timestamps are stored in UTC without a time zone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WORKSPACE_KEY = ["workspace_id"]
DOCUMENT_KEY = ["workspace_id", "document_id"]
FILE_KEY = ["workspace_id", "file_id"]
SEARCH_KEY = ["workspace_id", "search_id"]
HIT_KEY = ["workspace_id", "search_id", "document_id"]
JOB = ["workspace_id", "job_id"]
ITEM_KEY = ["workspace_id", "job_id", "file_id"]

# Sort order of each event log; the id breaks ties between equal timestamps.
CHANGE_ORDER = ["changed_at", "change_id"]
REPORT_ORDER = ["reported_at", "report_id"]
REQUEST_ORDER = ["requested_at", "request_id"]

# The platform's file_type codes for page images.
IMAGE_TYPES = (1, 3)

# Maximum filename and path lengths in the platform's worklist, in UTF-16 code units.
MAX_NAME_UNITS = 200
MAX_LOCATION_UNITS = 2000


class JobStatus:
    """Status codes for ``job_queue.status``."""

    SUBMITTED = 0
    RUNNING = 2
    COMPLETE = 4
    ERROR = 5

    CLOSED = (COMPLETE, ERROR)


class FileStatus:
    """Status codes for ``job_worklist.status``."""

    PENDING = 0
    TAKEN = 1
    READY = 3
    APPLIED = 4
    QUARANTINED = 5

    IN_FLIGHT = (TAKEN, READY)
    UNFINISHED = (PENDING, TAKEN, READY)


class FailureReason:
    """Reasons a file is quarantined instead of renamed."""

    UNREADABLE = "unreadable"
    NAME_TOO_LONG = "name_too_long"
    UNKNOWN_TYPE = "unknown_type"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        name: The table's name in a data folder.
        schema: The required columns. Report-only outputs declare no schema.
        key: The primary key columns, for tables that are merge targets.
        by_workspace: Whether the table is partitioned by workspace.
        open_ended: Whether undeclared columns are preserved instead of dropped.
    """

    name: str
    schema: StructType | None = None
    key: Sequence[str] = ()
    by_workspace: bool = False
    open_ended: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DATE, TIME = DateType(), TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema from the given column names and types, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


WORKSPACES = Table(
    "workspaces",
    columns(workspace_id=LONG, workspace_name=TEXT, is_active=BooleanType()),
)

CATALOG = Table(
    "file_catalog",
    columns(
        workspace_id=LONG,
        file_id=LONG,
        document_id=LONG,
        file_type=INT,
        filename=TEXT,
        location=TEXT,
        size_bytes=LONG,
        added_on=TIME,
    ),
    key=FILE_KEY,
    by_workspace=True,
    open_ended=True,
)

STORE = Table(
    "file_store", columns(location=TEXT, content=BinaryType(), size_bytes=LONG)
)

SHARE_SCAN = Table("share_scan", columns(entry_id=LONG, location=TEXT, size_bytes=LONG))

DOCUMENTS = Table(
    "case_documents",
    columns(
        workspace_id=LONG,
        document_id=LONG,
        parent_id=LONG,
        custodian=TEXT,
        doc_kind=TEXT,
        title=TEXT,
        doc_date=DATE,
    ),
    open_ended=True,
)

SAVED_SEARCHES = Table(
    "saved_searches",
    columns(
        workspace_id=LONG,
        search_id=LONG,
        custodian=TEXT,
        doc_kind=TEXT,
        title_text=TEXT,
        dated_from=DATE,
        dated_to=DATE,
    ),
)

HITS = Table(
    "search_hits",
    columns(workspace_id=LONG, search_id=LONG, document_id=LONG, fetched_at=TIME),
)

# Results from the latest evaluation of the saved searches.
SAVED_HITS = Table(
    "saved_search_hits", columns(workspace_id=LONG, search_id=LONG, document_id=LONG)
)

QUEUE = Table(
    "job_queue",
    columns(
        workspace_id=LONG,
        job_id=LONG,
        search_id=LONG,
        status=INT,
        owner_id=LONG,
        created_on=TIME,
        last_modified_on=TIME,
    ),
)

WORKLIST = Table(
    "job_worklist",
    columns(
        workspace_id=LONG,
        job_id=LONG,
        file_id=LONG,
        filename=TEXT,
        location=TEXT,
        status=INT,
        error=TEXT,
    ),
    by_workspace=True,
)

REQUESTS = Table(
    "job_requests",
    columns(
        request_id=LONG,
        workspace_id=LONG,
        job_id=LONG,
        search_id=LONG,
        requested_at=TIME,
    ),
)

REPORTS = Table(
    "worker_reports",
    columns(
        report_id=LONG,
        worker_id=LONG,
        workspace_id=LONG,
        job_id=LONG,
        status=INT,
        batch_files=INT,
        elapsed_ms=LONG,
        error_text=TEXT,
        reported_at=TIME,
    ),
)

CHANGES = Table(
    "catalog_changes",
    StructType(
        [*columns(change_id=LONG, change_kind=TEXT, changed_at=TIME), *CATALOG.schema]
    ),
)

QUARANTINE = Table(
    "quarantine",
    columns(workspace_id=LONG, file_id=LONG, filename=TEXT, location=TEXT, error=TEXT),
    key=FILE_KEY,
    by_workspace=True,
)

RENAMES = Table(
    "renames",
    columns(workspace_id=LONG, file_id=LONG, old_filename=TEXT, new_filename=TEXT),
    key=FILE_KEY,
    by_workspace=True,
)

PLATFORM_TABLES = (
    WORKSPACES,
    CATALOG,
    STORE,
    SHARE_SCAN,
    DOCUMENTS,
    SAVED_SEARCHES,
    HITS,
    QUEUE,
    WORKLIST,
    REQUESTS,
    REPORTS,
    CHANGES,
)
