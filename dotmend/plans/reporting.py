"""Reporting jobs that run against a data directory. Report logic is in ``dotmend.reports``."""

from pyspark.sql import DataFrame, SparkSession

from dotmend.operators.renames import evaluate_candidates
from dotmend.operators.selection import filter_open_jobs
from dotmend.options import BATCH_SIZE, DEFAULTS, RepairOptions
from dotmend.plans.common import read_hits, read_store
from dotmend.reports import catalog, estimates, jobs, logs, overlaps, preview, storage
from dotmend.schema import (
    CATALOG,
    DOCUMENTS,
    HITS,
    QUEUE,
    REPORTS,
    REQUESTS,
    SAVED_SEARCHES,
    SHARE_SCAN,
    STORE,
    WORKLIST,
    WORKSPACES,
    Table,
)
from dotmend.sources.warehouse import Target, Warehouse

FINDINGS = Table("catalog_findings")
RELOCATIONS = Table("relocations")


def _read_tables(spark: SparkSession, source: str, *wanted: Table) -> list[DataFrame]:
    tables = Warehouse(spark, source)
    return [
        read_hits(tables) if table is HITS else tables.read(table) for table in wanted
    ]


def validate_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return catalog rows that violate worklist constraints or referential integrity."""
    tables = Target(spark, source, target)
    tables.publish(
        {
            FINDINGS: catalog.find_rule_violations(
                tables.read(CATALOG), tables.read(DOCUMENTS)
            )
        }
    )
    return tables.read(FINDINGS)


def relocate_missing_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Propose a new location for each missing file, using the store and a scan of other shares.

    Publishes and returns the proposals without modifying the catalog or any stored file.
    """
    tables = Target(spark, source, target)
    listing_columns = ["location", "size_bytes"]
    stored_files = (
        tables.read(STORE)
        .select(listing_columns)
        .union(tables.read(SHARE_SCAN).select(listing_columns))
    )
    tables.publish(
        {RELOCATIONS: storage.propose_relocations(tables.read(CATALOG), stored_files)}
    )
    return tables.read(RELOCATIONS)


def extension_census(spark: SparkSession, source: str) -> DataFrame:
    """Profile catalog filenames: file counts and bytes by workspace, image flag and extension."""
    return catalog.profile_extensions(*_read_tables(spark, source, CATALOG))


def shared_locations(spark: SparkSession, source: str) -> DataFrame:
    """Find locations referenced by multiple catalog rows, with their most common extension."""
    return catalog.find_shared_locations(*_read_tables(spark, source, CATALOG))


def uncovered_documents(spark: SparkSession, source: str) -> DataFrame:
    """List documents with extensionless images that no open job covers, to scope the next job."""
    return catalog.find_uncovered_documents(
        *_read_tables(spark, source, CATALOG, HITS, QUEUE, DOCUMENTS)
    )


def backlog_growth(spark: SparkSession, source: str) -> DataFrame:
    """Report the daily growth of each workspace's backlog of extensionless images."""
    return catalog.compute_backlog_growth(*_read_tables(spark, source, CATALOG))


def faulty_load_runs(
    spark: SparkSession, source: str, min_length: int = 10
) -> DataFrame:
    """Trace missing extensions to faulty loads by finding long runs of extensionless images."""
    return catalog.find_extensionless_runs(
        *_read_tables(spark, source, CATALOG), min_length
    )


def sniff_stored_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the header and detected image type of every stored file."""
    return storage.detect_file_types(*_read_tables(spark, source, STORE))


def reconcile_catalog_store(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the catalog with the shares to find missing, orphaned, locked and resized files."""
    return storage.reconcile(*_read_tables(spark, source, CATALOG, STORE))


def unreadable_by_share(spark: SparkSession, source: str) -> DataFrame:
    """Count read failures by file share."""
    return storage.count_failures_by_share(*_read_tables(spark, source, CATALOG, STORE))


def extension_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find extensions that do not match the detected type; repairs skip names containing a dot."""
    return storage.find_extension_mismatches(
        *_read_tables(spark, source, CATALOG, STORE)
    )


def unknown_signatures(spark: SparkSession, source: str, places: int = 10) -> DataFrame:
    """Rank each workspace's unrecognised signatures to show which formats are worth supporting."""
    return storage.rank_unknown_signatures(
        *_read_tables(spark, source, CATALOG, STORE), places
    )


def repair_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report file counts at each repair stage and the expected outcomes, per workspace."""
    workspaces, files, hits, store = _read_tables(
        spark, source, WORKSPACES, CATALOG, HITS, STORE
    )
    return preview.compute_funnel(
        workspaces, files, evaluate_candidates(files, hits, store)
    )


def rename_collisions(
    spark: SparkSession, source: str, options: RepairOptions = DEFAULTS
) -> DataFrame:
    """Find proposed filenames that would collide with another file in the same document."""
    tables = Warehouse(spark, source)
    files = tables.read(CATALOG)
    outcomes = evaluate_candidates(
        files, read_hits(tables), read_store(tables, options), options
    )
    return preview.find_name_collisions(files, outcomes)


def document_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Report whether all images in each document would have a valid extension after a repair."""
    return preview.assess_document_readiness(
        *_read_tables(spark, source, DOCUMENTS, CATALOG, STORE)
    )


def queue_depth(spark: SparkSession, source: str) -> DataFrame:
    """Count queued jobs overall and by workspace, owner and status."""
    return jobs.compute_queue_depth(*_read_tables(spark, source, QUEUE))


def job_completion(spark: SparkSession, source: str) -> DataFrame:
    """Report each queued job's pending, in-flight and failed files, and whether it is complete."""
    return jobs.summarize_job_completion(*_read_tables(spark, source, QUEUE, WORKLIST))


def plan_batches(
    spark: SparkSession, source: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split each job's pending files into batches for a staged rollout."""
    return jobs.compute_batch_ranges(*_read_tables(spark, source, WORKLIST), batch_size)


def stale_worklist_rows(spark: SparkSession, source: str) -> DataFrame:
    """Find files that changed since staging, before a commit overwrites a concurrent update."""
    return jobs.find_stale_items(*_read_tables(spark, source, WORKLIST, CATALOG))


def stranded_files(spark: SparkSession, source: str) -> DataFrame:
    """Find unfinished files that no worker will process because their job is no longer open."""
    return jobs.find_orphaned_items(
        *_read_tables(spark, source, WORKLIST, QUEUE, CATALOG)
    )


def search_result_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit each job's search results to distinguish missing searches from empty ones."""
    return jobs.audit_search_results(
        *_read_tables(spark, source, QUEUE, HITS, SAVED_SEARCHES, DOCUMENTS)
    )


def overlapping_jobs(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of open jobs that would repair the same files, and measure their overlap."""
    queue, hits, files = _read_tables(spark, source, QUEUE, HITS, CATALOG)
    return overlaps.find_overlapping_jobs(filter_open_jobs(queue), hits, files)


def double_claimed_jobs(spark: SparkSession, source: str) -> DataFrame:
    """Find calls in which two workers processed the same job concurrently."""
    return overlaps.find_concurrent_calls(*_read_tables(spark, source, REPORTS))


def job_turnaround(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct job runs from the logs, with turnaround time from request to completion."""
    return logs.reconstruct_job_runs(*_read_tables(spark, source, REPORTS, REQUESTS))


def replay_request_log(spark: SparkSession, source: str) -> DataFrame:
    """Classify past requests by whether they started a job or the job was already queued."""
    return logs.classify_requests(*_read_tables(spark, source, REQUESTS, REPORTS))


def worker_throughput(spark: SparkSession, source: str) -> DataFrame:
    """Report each worker's daily calls, failures and throughput."""
    return logs.summarize_daily_worker_stats(*_read_tables(spark, source, REPORTS))


def approx_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct document and location counts for extensionless images."""
    return estimates.estimate_backlog_size(*_read_tables(spark, source, CATALOG))


def approx_size_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate file size quantiles by type, as a baseline for finding truncated or oversized files."""
    return estimates.estimate_size_quantiles(*_read_tables(spark, source, STORE))


def estimate_type_mix(
    spark: SparkSession,
    source: str,
    options: RepairOptions = DEFAULTS,
    chance: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate a repair's outcome by reading only a random sample of the extensionless images."""
    tables = Warehouse(spark, source)
    files = tables.read(CATALOG)
    store = read_store(tables, options)
    return estimates.estimate_type_distribution(files, store, chance, seed, options)


def sample_renames_for_review(
    spark: SparkSession, source: str, draws: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ready renames per workspace and extension for manual review before the commit."""
    return estimates.sample_ready_renames(
        *_read_tables(spark, source, WORKLIST), draws, seed
    )
