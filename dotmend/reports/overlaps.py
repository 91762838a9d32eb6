"""Duplicate work reports: jobs that share files, and workers that run the same job concurrently.

Both reports return pairs. Neither uses a full self-join within each group, so the cost scales
with the number of output pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.functions.clock import from_micros, to_micros
from dotmend.functions.rows import is_extensionless_image, is_job_report
from dotmend.operators.joins import fan_out_join, lookup_join, tiled_join
from dotmend.operators.selection import filter_hits_by_jobs
from dotmend.schema import DOCUMENT_KEY, HIT_KEY, JOB, SEARCH_KEY, WORKSPACE_KEY
from dotmend.sources.scratch import materialize

# Each time grid level has cells four times as wide as the previous level.
_GRID_STEP_BITS = 2


def find_overlapping_jobs(
    jobs: DataFrame, hits: DataFrame, files: DataFrame
) -> DataFrame:
    """Return job pairs that share extensionless images, with the count and Jaccard ``overlap``.

    Overlaps are computed between searches first, then expanded to the jobs of those searches.
    """
    file_counts = (
        files.where(is_extensionless_image())
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count("*").alias("n_files"))
    )
    job_hits = filter_hits_by_jobs(hits, jobs).select(*HIT_KEY).distinct()
    job_hits = materialize(lookup_join(job_hits, file_counts, DOCUMENT_KEY, "inner"))

    search_sizes = job_hits.groupBy(*SEARCH_KEY).agg(F.sum("n_files").alias("n_files"))
    search_sizes = search_sizes.join(
        jobs.groupBy(*SEARCH_KEY).agg(F.count("*").alias("n_jobs")), SEARCH_KEY
    )
    sized_jobs = materialize(
        lookup_join(jobs.select(*JOB, "search_id"), search_sizes, SEARCH_KEY, "inner")
    )
    other_jobs = sized_jobs.withColumnsRenamed(
        {"job_id": "other_job_id", "n_files": "other_files"}
    )

    # Join each search pair to the first search's jobs, then to the second's with a tiled join.
    partial_pairs = lookup_join(
        _count_search_overlaps(job_hits), sized_jobs.drop("n_jobs"), SEARCH_KEY, "inner"
    )
    partial_pairs = partial_pairs.drop("search_id").withColumnRenamed(
        "other_search_id", "search_id"
    )
    partial_pairs = lookup_join(
        partial_pairs, search_sizes.drop("n_files"), SEARCH_KEY, "inner"
    )
    pairs = tiled_join(other_jobs, partial_pairs, SEARCH_KEY, size="n_jobs")

    job_id = F.col("job_id")
    other_job_id = F.col("other_job_id")
    n_shared = F.col("n_shared")
    return pairs.where(~F.col("same_search") | (job_id < other_job_id)).select(
        *WORKSPACE_KEY,
        F.least(job_id, other_job_id).alias("job_id"),
        F.greatest(job_id, other_job_id).alias("other_job_id"),
        n_shared,
        (n_shared / (F.col("n_files") + F.col("other_files") - n_shared)).alias(
            "overlap"
        ),
    )


def _count_search_overlaps(hits: DataFrame) -> DataFrame:
    """Count the shared files for each unordered pair of searches, including self-pairs.

    Documents matched by the same set of searches are collapsed into one row first, so broad
    searches are not paired again for every document. Each set is identified by a 128-bit
    fingerprint.
    """
    search_id = F.col("search_id")
    other_search_id = F.col("other_search_id")
    hash_cols = ["high", "low"]
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(name), search_id)).alias(name) for name in hash_cols
    ]
    document_groups = (
        hits.groupBy(*DOCUMENT_KEY, "n_files")
        .agg(F.count("*").alias("n_searches"), *fingerprint)
        .groupBy(*WORKSPACE_KEY, "n_searches", *hash_cols)
        .agg(
            F.min("document_id").alias("document_id"), F.sum("n_files").alias("n_files")
        )
        .drop(*hash_cols)
    )
    group_hits = lookup_join(
        hits.select(*HIT_KEY), document_groups, DOCUMENT_KEY, "inner"
    )
    other_hits = group_hits.select(
        *DOCUMENT_KEY, "n_searches", search_id.alias("other_search_id")
    )
    return (
        tiled_join(group_hits, other_hits, DOCUMENT_KEY, size="n_searches")
        .where(search_id <= other_search_id)
        .groupBy(*SEARCH_KEY, other_search_id)
        .agg(F.sum("n_files").alias("n_shared"))
        .withColumn("same_search", search_id == other_search_id)
    )


def find_concurrent_calls(reports: DataFrame) -> DataFrame:
    """Return pairs of calls by different workers on the same job that overlap in time.

    Two calls overlap if one starts during the other. Each call is indexed by the one or two cells
    it spans on a time grid whose cell width is close to the call's duration. Its start time is then
    used to probe every grid level of its job. A probe first finds the other workers in a cell and
    then joins to their calls only, so a busy worker's calls are never compared with each other.
    """
    start = F.col("start")
    end = F.col("end")
    worker_id = F.col("worker_id")
    calls = materialize(_get_multi_worker_calls(reports))
    call = F.struct(start, "report_id", worker_id, end)

    def to_cell(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("grid"))

    cell_key = [*JOB, "grid", "cell"]
    spanned_cells = F.explode(F.sequence(to_cell(start), to_cell(end - 1))).alias(
        "cell"
    )
    indexed_calls = calls.select(
        *JOB, "grid", spanned_cells, worker_id.alias("holder"), call.alias("earlier")
    )
    probes = calls.withColumn("grid", F.explode("grids"))
    probes = probes.select(
        *JOB, "grid", to_cell(start).alias("cell"), call.alias("later")
    )

    earlier, later = F.col("earlier"), F.col("later")
    worker_ranges = indexed_calls.groupBy(*cell_key, "holder").agg(
        F.min(earlier["start"]).alias("since"), F.max(earlier["end"]).alias("until")
    )
    starts_in_range = later["start"].between(F.col("since"), F.col("until") - 1)
    candidates = fan_out_join(probes, worker_ranges, cell_key)
    candidates = candidates.where(
        (F.col("holder") != later["worker_id"]) & starts_in_range
    )
    pairs = fan_out_join(candidates, indexed_calls, [*cell_key, "holder"])
    pairs = pairs.where((earlier < later) & (later["start"] < earlier["end"]))

    in_id_order = earlier["report_id"] < later["report_id"]
    first = F.when(in_id_order, earlier).otherwise(later)
    second = F.when(in_id_order, later).otherwise(earlier)
    return pairs.select(
        first["report_id"].alias("report_id"),
        second["report_id"].alias("other_report_id"),
        *JOB,
        first["worker_id"].alias("worker_id"),
        second["worker_id"].alias("other_worker_id"),
        from_micros(later["start"]).alias("overlap_from"),
        from_micros(F.least(earlier["end"], later["end"])).alias("overlap_to"),
    )


def _get_multi_worker_calls(reports: DataFrame) -> DataFrame:
    """Return timed calls of multi-worker jobs, with the grid level of the call and all of its job's."""
    end = to_micros(F.col("reported_at"))
    duration_micros = F.col("elapsed_ms") * 1000
    grid = (F.ceil(F.log2(duration_micros) / _GRID_STEP_BITS) * _GRID_STEP_BITS).cast(
        "int"
    )
    calls = (
        reports.where(is_job_report() & (F.col("elapsed_ms") > 0))
        .select(
            *JOB,
            "report_id",
            "worker_id",
            (end - duration_micros).alias("start"),
            end.alias("end"),
            grid.alias("grid"),
        )
        .distinct()
    )
    has_multiple_workers = F.min("worker_id") != F.max("worker_id")
    multi_worker_jobs = (
        calls.groupBy(*JOB)
        .agg(
            has_multiple_workers.alias("contested"),
            F.collect_set("grid").alias("grids"),
        )
        .where("contested")
    )
    return lookup_join(calls, multi_worker_jobs.drop("contested"), JOB, "inner")
