"""The worklist: files staged for a job, repaired batch by batch.

An item goes from pending to taken to ready (its new name computed) to applied, and is then
purged. One that fails is quarantined and stays, which keeps it from being staged again.

Stopped workers leave identical copies of items, so the operators here expect a worklist that has
been through ``distinct``.

Many jobs may name one broad search, and each has an item for every file of it. Such files are
therefore found, ranked and examined once per search, and are copied to the jobs last of all.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.names import has_dot, strip_extension
from dotmend.functions.rows import has_status, is_extensionless, is_not_true
from dotmend.operators.joins import (
    SplitJoinResult,
    fan_out_join,
    lookup_join,
    semi_join,
    split_skew_join,
    anti_join,
    prefiltered_lookup_join,
)
from dotmend.operators.keyed import latest_per_key, update_where
from dotmend.operators.ordered import (
    OrderedGroups,
    max_before,
    sum_before,
    top_per_group,
)
from dotmend.operators.renames import evaluate_files
from dotmend.operators.selection import (
    filter_eligible_files,
    filter_status,
    filter_hits_by_jobs,
)
from dotmend.options import BATCH_SIZE, DEFAULTS, RepairOptions
from dotmend.schema import (
    DOCUMENT_KEY,
    FILE_KEY,
    HIT_KEY,
    ITEM_KEY,
    JOB,
    SEARCH_KEY,
    WORKLIST,
    FileStatus,
    JobStatus,
)
from dotmend.sources.scratch import materialize


def split_by_jobs(worklist: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The items of these jobs, and all other items."""
    keys = jobs.select(*JOB)
    return lookup_join(worklist, keys, JOB, "left_semi"), lookup_join(
        worklist, keys, JOB, "left_anti"
    )


def join_files_to_searches(files: DataFrame, hits: DataFrame) -> DataFrame:
    """Each file once for every search that hit its document, with that ``search_id``."""
    return fan_out_join(files, hits.select(*HIT_KEY).distinct(), DOCUMENT_KEY)


def join_files_to_jobs(files: DataFrame, hits: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each file once for every job whose search hit its document, with that ``job_id``."""
    found = join_files_to_searches(files, filter_hits_by_jobs(hits, jobs))
    return fan_out_join(found, jobs.select(*JOB, "search_id"), SEARCH_KEY).drop(
        "search_id"
    )


def apply_repair_outcomes(
    held: DataFrame, outcomes: DataFrame, hits: DataFrame, jobs: DataFrame
) -> SplitJoinResult:
    """What some jobs hold after their searches were repaired in one pass.

    Applied items and those of examined files are gone; each failed file is quarantined in every job
    that wanted it.
    """
    failed = outcomes.where(F.col("error").isNotNull())
    failed = failed.select(*FILE_KEY, "document_id", "filename", "location", "error")
    failed = join_files_to_searches(failed, hits).withColumn(
        "status", F.lit(FileStatus.QUARANTINED)
    )
    jobs = jobs.select(*JOB, "search_id")
    new = split_skew_join(
        materialize(failed), jobs, SEARCH_KEY, F.lit(True), WORKLIST.columns
    )
    unapplied = filter_status(held, exclude=[FileStatus.APPLIED])
    return SplitJoinResult(
        anti_join(unapplied, outcomes, FILE_KEY).unionByName(new.ordinary), new.bulk
    )


def to_pending_items(files: DataFrame) -> DataFrame:
    """Pending items for catalog rows that carry a ``job_id``."""
    status = F.lit(FileStatus.PENDING)
    error = F.lit(None).cast("string")
    return files.withColumns({"status": status, "error": error}).select(
        WORKLIST.columns
    )


def anti_join_staged(items: DataFrame, worklist: DataFrame) -> DataFrame:
    """Drop the items that their job already holds, in any status."""
    return items.join(worklist.select(*ITEM_KEY), ITEM_KEY, "left_anti")


def find_unstaged_items(
    worklist: DataFrame,
    files: DataFrame,
    hits: DataFrame,
    jobs: DataFrame,
    images_only: bool = True,
) -> DataFrame:
    """Pending items for the candidates of each job that the worklist lacks."""
    eligible = filter_eligible_files(files, images_only)
    eligible = eligible.select(*FILE_KEY, "document_id", "filename", "location")
    return anti_join_staged(
        to_pending_items(join_files_to_jobs(eligible, hits, jobs)), worklist
    )


@dataclass(frozen=True)
class StagedWorklist:
    """A worklist whose new items have not been copied from each search to its jobs yet.

    Attributes:
        held: The items that the jobs had before.
        jobs: Each job with its ``search_id``.
        candidates: Each search's files. One is a pending item of every job on that search but
            its ``holders``, which had it before.
    """

    held: DataFrame
    jobs: DataFrame
    candidates: DataFrame

    @property
    def items(self) -> DataFrame:
        """The whole worklist, with one row per job and file."""
        new = fan_out_join(self.candidates, self.jobs, SEARCH_KEY).where(_is_new())
        return self.held.unionByName(to_pending_items(new))


def _is_new() -> Column:
    return is_not_true(F.array_contains("holders", F.col("job_id")))


def populate_worklist(
    worklist: DataFrame,
    files: DataFrame,
    hits: DataFrame,
    jobs: DataFrame,
    images_only: bool = True,
) -> StagedWorklist:
    """The worklist with every job's candidates staged. A second call on its items adds nothing.

    The candidates are stored, so that the searches run once however often the result is read.
    """
    held = materialize(worklist)
    jobs = jobs.select(*JOB, "search_id")
    eligible = filter_eligible_files(files, images_only)
    found = join_files_to_searches(
        eligible.select(*FILE_KEY, "document_id", "filename", "location"), hits
    )
    key = [*SEARCH_KEY, "file_id"]
    holders = F.collect_set("job_id").alias("holders")
    holders = (
        lookup_join(held.select(*ITEM_KEY), jobs, JOB, "inner")
        .groupBy(*key)
        .agg(holders)
    )
    return StagedWorklist(
        held, jobs, materialize(found.drop("document_id").join(holders, key, "left"))
    )


def filter_pending_items(worklist: DataFrame) -> DataFrame:
    """The items that no batch has taken yet."""
    return filter_status(worklist, include=[FileStatus.PENDING])


def assign_batch_numbers(items: DataFrame, n: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_no``, counted from 1: each job's items are taken ``n`` at a time by file id."""
    batch_no = _batch_number(n).alias("batch_no")
    ranked = OrderedGroups.of(items, JOB, ["file_id"]).scan(
        earlier=sum_before(F.lit(1))
    )
    return ranked.rows.select(*items.columns, batch_no)


def _batch_number(n: int) -> Column:
    if n < 1:
        raise ValueError(f"the batch size must be positive, not {n}")
    return (F.expr(f"earlier div {n:d}") + 1).cast("int")


def plan_next_batch(worklist: DataFrame, n: int = BATCH_SIZE) -> DataFrame:
    """For each job with pending items, the ``last_file_id`` of the ``n`` lowest among them."""
    lowest = top_per_group(
        filter_pending_items(worklist).select(*ITEM_KEY), JOB, ["file_id"], n, "place"
    )
    return lowest.groupBy(*JOB).agg(F.max("file_id").alias("last_file_id"))


def plan_next_staged_batch(staged: StagedWorklist, n: int = BATCH_SIZE) -> DataFrame:
    """What ``next_batch`` gives for the staged items, with each ``search_id``, without making them.

    A job's pending files are its search's candidates, less those that it holds in another status,
    plus the pending ones that it holds besides. Each of these exceptions shifts the places of all
    later files by one, so those within the batch tell at which candidate the batch ends.
    """
    if n < 1:
        raise ValueError(f"the number of rows to take must be positive, not {n}")
    file_id = F.col("file_id")
    shift = F.col("shift")
    is_candidate = F.col("job_id").isNull()
    candidates = staged.candidates.select(*SEARCH_KEY, "file_id")
    held = lookup_join(
        staged.held.select(*ITEM_KEY, "status"), staged.jobs, JOB, "inner"
    )
    # A candidate has no job id, and so sorts just ahead of the items that hold its file.
    merged = candidates.unionByName(held, allowMissingColumns=True)
    ranked = OrderedGroups.of(merged, SEARCH_KEY, ["file_id", "job_id"]).scan(
        earlier=sum_before(is_candidate),
        previous=max_before(F.when(is_candidate, file_id)),
    )
    found = F.col("previous").eqNullSafe(file_id).cast("long")
    pending = F.col("status").eqNullSafe(FileStatus.PENDING).cast("long")
    exceptions = ranked.rows.where(~is_candidate & (pending != found)).select(
        *ITEM_KEY,
        (F.col("earlier") - found).alias("earlier"),
        (pending - found).alias("shift"),
    )
    placed = (
        OrderedGroups.of(exceptions, JOB, ["file_id"])
        .scan(shifted=sum_before(shift))
        .rows
    )
    reached = placed.where(F.col("earlier") + F.col("shifted") < n).groupBy(*JOB)
    last_own = F.max(F.when(shift > 0, file_id)).alias("own")
    reached = reached.agg(F.sum(shift).alias("shift"), last_own)

    jobs = lookup_join(staged.jobs, candidates.groupBy(*SEARCH_KEY).count(), SEARCH_KEY)
    jobs = jobs.join(reached, JOB, "left").fillna({"count": 0, "shift": 0})
    jobs = jobs.where(F.col("count") + shift > 0).withColumn(
        "place", F.least(n - shift, "count")
    )
    places = ranked.rows.where(is_candidate).withColumn("place", F.col("earlier") + 1)
    ends = lookup_join(
        jobs, places.select(*SEARCH_KEY, "place", "file_id"), [*SEARCH_KEY, "place"]
    )
    return ends.select(
        *JOB, "search_id", F.greatest("own", "file_id").alias("last_file_id")
    )


def _in_batch() -> Column:
    reached = F.coalesce(F.col("file_id") <= F.col("last_file_id"), F.lit(False))
    return has_status(FileStatus.PENDING) & reached


def fetch_batch(worklist: DataFrame, batch: DataFrame) -> DataFrame:
    """The items of a batch that ``next_batch`` has chosen."""
    reached = lookup_join(filter_pending_items(worklist), batch, JOB, "inner")
    return reached.where(_in_batch()).drop("last_file_id")


def mark_batch(worklist: DataFrame, batch: DataFrame) -> DataFrame:
    """The worklist with a batch's items marked as taken."""
    taken = update_where(
        lookup_join(worklist, batch, JOB), {"status": FileStatus.TAKEN}, _in_batch()
    )
    return taken.drop("last_file_id")


def process_items(
    items: DataFrame,
    store: DataFrame | None,
    options: RepairOptions = DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Examine items: each comes back ready under its new name, or quarantined under its old one.

    ``keep`` names further columns to carry along.
    """
    outcomes = evaluate_files(
        items.select(*ITEM_KEY, "filename", "location", *keep), store, options
    )
    status = F.when(F.col("error").isNull(), FileStatus.READY).otherwise(
        FileStatus.QUARANTINED
    )
    settled = {"filename": F.coalesce("new_filename", "filename"), "status": status}
    return outcomes.withColumns(settled).select(*WORKLIST.columns, *keep)


def record_results(
    worklist: DataFrame, batch: DataFrame, results: DataFrame
) -> DataFrame:
    """The worklist with a batch's settled items in place of its pending ones."""
    untaken = lookup_join(worklist, batch, JOB).where(~_in_batch())
    return untaken.drop("last_file_id").unionByName(results)


def get_ready_renames(worklist: DataFrame) -> DataFrame:
    """One ``new_filename`` and ``job_id`` per file with a ready item; the highest job id wins."""
    ready = filter_status(worklist, include=[FileStatus.READY])
    return latest_per_key(
        ready.select(*ITEM_KEY, F.col("filename").alias("new_filename")),
        FILE_KEY,
        ["job_id"],
    )


@dataclass(frozen=True)
class BatchResult:
    """What one batch of every job came to.

    Attributes:
        jobs: The jobs that took a batch.
        renames: The names for ``apply_renames``.
        applied: The items that are applied, now or earlier, and are to be purged.
        remaining: The worklist after that purge.
    """

    jobs: DataFrame
    renames: DataFrame
    applied: DataFrame
    remaining: SplitJoinResult


def repair_batch(
    staged: StagedWorklist,
    store: DataFrame | None,
    n: int = BATCH_SIZE,
    options: RepairOptions = DEFAULTS,
) -> BatchResult:
    """Repair at most ``n`` pending files of each job.

    A job that takes a batch applies all its ready names, including those that an earlier worker
    computed but never applied. A job with nothing pending changes nothing. Only the batch is
    stored, never the backlog behind it.
    """
    worklist = staged.held
    takers = materialize(plan_next_staged_batch(staged, n))
    batch = takers.drop("search_id")
    ready = has_status(FileStatus.READY)
    reach = takers.groupBy(*SEARCH_KEY).agg(F.max("last_file_id").alias("last_file_id"))
    waiting = staged.candidates.withColumn("status", F.lit(FileStatus.PENDING))
    reached = (
        lookup_join(waiting, reach, SEARCH_KEY, "inner")
        .where(_in_batch())
        .drop("last_file_id")
    )
    taken = fetch_batch(worklist, batch).unionByName(reached, allowMissingColumns=True)
    settled = materialize(
        process_items(taken, store, options, keep=["search_id", "holders"])
    )
    results = settled.where(F.col("job_id").isNotNull()).select(WORKLIST.columns)
    shared = settled.where(F.col("job_id").isNull()).drop("job_id")

    # A job gets the settled row of a candidate within its batch, and the pending row of any other.
    beyond = F.col("file_id") > F.col("last_file_id")
    fits = _is_new() & (has_status(FileStatus.PENDING) == beyond)
    unapplied = shared.where(~ready).unionByName(waiting, allowMissingColumns=True)
    new = split_skew_join(unapplied, takers, SEARCH_KEY, fits, WORKLIST.columns)
    named = split_skew_join(
        shared.where(ready), takers, SEARCH_KEY, fits, WORKLIST.columns
    ).rows
    # Reduced by an aggregate that needs no sort before the names of different jobs compete.
    highest = named.groupBy(*named.drop("job_id").columns).agg(
        F.max("job_id").alias("job_id")
    )

    due = results.where(ready).unionByName(
        lookup_join(worklist.where(ready), batch, JOB, "left_semi")
    )
    left = lookup_join(
        filter_status(worklist, exclude=[FileStatus.APPLIED]), batch, JOB
    )
    left = left.where(~_in_batch() & ~(ready & F.col("last_file_id").isNotNull()))
    left = left.drop("last_file_id").unionByName(results.where(~ready))
    applied = due.unionByName(filter_status(worklist, include=[FileStatus.APPLIED]))
    return BatchResult(
        batch.select(*JOB),
        get_ready_renames(due.unionByName(highest)),
        applied.unionByName(named).withColumn("status", F.lit(FileStatus.APPLIED)),
        SplitJoinResult(left.unionByName(new.ordinary), new.bulk),
    )


def build_batch_log(
    outcomes: DataFrame, hits: DataFrame, jobs: DataFrame, n: int = BATCH_SIZE
) -> DataFrame:
    """What each worker call achieves if every job is run to its end, ``n`` files at a time.

    Calls take files in the order of their ids, so a file's rank decides its call and nothing has
    to loop. Jobs on one search have the same log, so ranks are computed once per search. Each job
    ends with a call that finds nothing and completes it.
    """
    failed = F.col("failed")
    files = outcomes.select(
        *FILE_KEY, "document_id", F.col("error").isNotNull().alias("failed")
    )
    wanted = join_files_to_searches(files, hits).drop("document_id")
    ordered = OrderedGroups.of(wanted, SEARCH_KEY, ["file_id"])
    ranked = ordered.scan(earlier=sum_before(F.lit(1))).rows
    calls = ranked.groupBy(*SEARCH_KEY, _batch_number(n).alias("round_no")).agg(
        F.count_if(~failed).alias("n_renamed"),
        F.count_if(failed).alias("n_failed"),
        (F.max("earlier") + 1).alias("n_taken"),
    )
    calls = lookup_join(calls, ordered.rows.groupBy(*SEARCH_KEY).count(), SEARCH_KEY)
    calls = calls.withColumn("n_pending", F.col("count") - F.col("n_taken"))

    counts = ["n_renamed", "n_failed", "n_pending"]
    working = F.struct("round_no", *counts, F.lit(JobStatus.RUNNING).alias("status"))
    closing = F.struct(
        (F.coalesce("round_no", F.lit(0)) + 1).alias("round_no"),
        *(F.lit(0).cast("long").alias(name) for name in counts),
        F.lit(JobStatus.COMPLETE).alias("status"),
    )
    entries = (
        F.when(F.col("round_no").isNull(), F.array(closing))
        .when(F.col("n_pending") == 0, F.array(working, closing))
        .otherwise(F.array(working))
    )
    return lookup_join(jobs.select(*JOB, "search_id"), calls, SEARCH_KEY).select(
        *JOB, F.inline(entries)
    )


def recheck_quarantined(
    worklist: DataFrame,
    files: DataFrame,
    store: DataFrame | None,
    options: RepairOptions = DEFAULTS,
) -> DataFrame:
    """Try each quarantined item again under the catalog's present name and location.

    Gives ``old_error``, ``new_filename`` and an ``outcome``: ``deleted``, ``not_needed`` (the file
    no longer lacks an extension), ``renamed``, or the reason for which it failed again.
    """
    items = filter_status(worklist, include=[FileStatus.QUARANTINED])
    items = items.select(*ITEM_KEY, F.col("error").alias("old_error"))
    present = files.select(
        *FILE_KEY, "filename", "location", F.lit(True).alias("exists")
    )
    # Without a location, a file that needs no repair is not opened.
    present = present.withColumn(
        "location", F.when(is_extensionless(), F.col("location"))
    )
    tried = evaluate_files(
        prefiltered_lookup_join(items, present, FILE_KEY), store, options
    )

    error = F.when(is_extensionless(), F.col("error")).alias("error")
    outcome = (
        F.when(is_extensionless(), F.coalesce("error", F.lit("renamed")))
        .when(F.col("exists"), "not_needed")
        .otherwise("deleted")
    )
    return tried.select(
        *ITEM_KEY, "old_error", outcome.alias("outcome"), "new_filename", error
    )


def compare_with_catalog(items: DataFrame, files: DataFrame) -> DataFrame:
    """Add a ``finding`` to items whose file was ``deleted``, ``renamed`` or ``moved`` since.

    Also adds ``staged_name``, the name before any repair, and the present ``catalog_name``.
    """
    name = F.col("filename")
    staged_name = F.when(has_status(FileStatus.READY), strip_extension(name)).otherwise(
        name
    )
    present = files.select(*FILE_KEY, F.struct(name, "location").alias("present"))
    catalog_name = F.col("present.filename")
    finding = (
        F.when(F.col("present").isNull(), "deleted")
        .when(~catalog_name.eqNullSafe(staged_name), "renamed")
        .when(~F.col("present.location").eqNullSafe(F.col("location")), "moved")
    )
    added = {
        "finding": finding,
        "staged_name": staged_name,
        "catalog_name": catalog_name,
    }
    return (
        prefiltered_lookup_join(items, present, FILE_KEY)
        .withColumns(added)
        .drop("present")
    )


def get_rollback_renames(files: DataFrame, worklist: DataFrame) -> DataFrame:
    """The ``new_filename`` that undoes a repair, for each file whose name the worklist records.

    A name that was edited since no longer matches and is left out. Ready items count as well as
    applied ones, because a worker may have stopped just after writing the catalog.
    """
    name = F.col("filename")
    named = [*FILE_KEY, "filename"]
    recorded = filter_status(worklist, include=[FileStatus.READY, FileStatus.APPLIED])
    dotted = files.where(has_dot(name)).select(*named)
    original = strip_extension(name).alias("new_filename")
    return semi_join(dotted, recorded, named).select(*FILE_KEY, original)
