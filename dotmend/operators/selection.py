"""Filters that select the workspaces, jobs and files to repair."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.rows import has_status, is_extensionless, is_image
from dotmend.operators.joins import semi_join
from dotmend.schema import DOCUMENT_KEY, JOB, SEARCH_KEY, JobStatus


@dataclass(frozen=True)
class JobScope:
    """The jobs that a run may process, selected by workspace or individually.

    Attributes:
        workspaces: Ids of the workspaces whose jobs are all in scope.
        jobs: ``(workspace_id, job_id)`` pairs. If both attributes are None, all jobs are in scope.
    """

    workspaces: Collection[int] | None = None
    jobs: Collection[tuple[int, int]] | None = None

    @property
    def workspace_ids(self) -> set[int] | None:
        """The workspace ids referenced by the scope, or None if it is unrestricted."""
        if self.workspaces is None and self.jobs is None:
            return None
        return {
            *(self.workspaces or ()),
            *(workspace for workspace, _ in self.jobs or ()),
        }

    def covers(self) -> Column:
        """Return a predicate that matches the job or worklist rows in scope."""
        if self.workspace_ids is None:
            return F.lit(True)
        job_keys = [f"{workspace}:{job}" for workspace, job in self.jobs or ()]
        in_workspaces = F.col("workspace_id").isin(list(self.workspaces or ()))
        return in_workspaces | F.concat_ws(":", *JOB).isin(job_keys)


ALL_JOBS = JobScope()


def list_workspaces(rows: DataFrame) -> list[int]:
    """Collect the distinct workspace ids. There is at most one per partition directory."""
    return [
        row.workspace_id for row in rows.select("workspace_id").distinct().collect()
    ]


def filter_workspaces(
    rows: DataFrame, workspace_ids: Collection[int] | None
) -> DataFrame:
    """Filter by workspace id, or keep all rows if None. Enables partition pruning by workspace."""
    if workspace_ids is None:
        return rows
    return rows.where(F.col("workspace_id").isin(list(workspace_ids)))


def filter_extensionless(files: DataFrame) -> DataFrame:
    """Keep files whose name contains no dot. Empty names are kept and null names are dropped."""
    return files.where(is_extensionless())


def filter_file_type(files: DataFrame, images_only: bool = True) -> DataFrame:
    """Keep only page images if ``images_only`` is set, otherwise all files, including null types."""
    return files.where(is_image()) if images_only else files


def filter_eligible_files(files: DataFrame, images_only: bool = True) -> DataFrame:
    """Keep files that are eligible for repair, regardless of search hits."""
    return filter_file_type(filter_extensionless(files), images_only)


def filter_status(
    rows: DataFrame,
    include: Collection[int] | None = None,
    exclude: Collection[int] | None = None,
) -> DataFrame:
    """Filter jobs or worklist rows by status. A null status matches neither list."""
    if include is not None:
        rows = rows.where(has_status(*include))
    if exclude is not None:
        rows = rows.where(~has_status(*exclude))
    return rows


def filter_open_jobs(queue: DataFrame) -> DataFrame:
    """Keep jobs that have neither completed nor failed."""
    return filter_status(queue, exclude=JobStatus.CLOSED)


def filter_hits_by_jobs(hits: DataFrame, jobs: DataFrame) -> DataFrame:
    """Keep hits from the searches referenced by the given jobs."""
    return semi_join(hits, jobs, SEARCH_KEY)


def filter_files_by_hits(files: DataFrame, hits: DataFrame) -> DataFrame:
    """Keep files whose document has a search hit. Duplicate hits do not duplicate files."""
    return semi_join(files, hits, DOCUMENT_KEY)


def find_candidates(
    files: DataFrame, hits: DataFrame, images_only: bool = True
) -> DataFrame:
    """Return the repair candidates: extensionless files of an eligible type with a search hit."""
    return filter_files_by_hits(filter_eligible_files(files, images_only), hits)
