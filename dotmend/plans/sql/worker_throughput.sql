WITH calls AS (
    SELECT *, error_text IS NULL AND batch_files > 0 AND elapsed_ms > 0 AS productive FROM reports
)
SELECT worker_id, reported_at::DATE AS report_day, count(*) AS n_calls,
    count(*) - count(job_id) AS n_idle, count(error_text) AS n_errors,
    coalesce(sum(batch_files) FILTER (productive), 0)::BIGINT AS n_files,
    n_files / (sum(elapsed_ms) FILTER (productive) / 1000) AS files_per_second,
    median(elapsed_ms::DOUBLE) FILTER (productive) AS median_ms
FROM calls
GROUP BY 1, 2
