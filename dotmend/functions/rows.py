"""Row-level predicates for the platform's tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dotmend.functions.names import has_dot
from dotmend.schema import IMAGE_TYPES, JobStatus


def is_not_true(condition: Column) -> Column:
    """Match rows where the condition is false or null: exactly those ``where`` would drop."""
    return ~F.coalesce(condition, F.lit(False))


def is_image() -> Column:
    """Match catalog rows that are page images."""
    return F.col("file_type").isin(*IMAGE_TYPES)


def is_extensionless() -> Column:
    """Match rows whose file name is non-null (possibly empty) and contains no dot."""
    return ~has_dot(F.col("filename"))


def is_extensionless_image() -> Column:
    """Match catalog rows that are page images with a missing extension."""
    return is_image() & is_extensionless()


def has_status(*codes: int) -> Column:
    """Match job or worklist rows with any of the given status codes."""
    return F.col("status").isin(*codes)


def is_open() -> Column:
    """Match jobs that have neither completed nor failed."""
    return ~has_status(*JobStatus.CLOSED)


def is_delete() -> Column:
    """Match catalog changes that delete a file; all other change kinds carry the full row."""
    return F.col("change_kind") == "delete"


def is_job_report() -> Column:
    """Match worker reports that refer to a job rather than to a poll of an empty queue."""
    return F.col("workspace_id").isNotNull() & F.col("job_id").isNotNull()


def is_productive() -> Column:
    """Match successful worker calls with a non-empty batch and a positive duration."""
    return (
        F.col("error_text").isNull()
        & (F.col("batch_files") > 0)
        & (F.col("elapsed_ms") > 0)
    )
