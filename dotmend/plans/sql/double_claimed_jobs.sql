WITH calls AS (
    SELECT *, reported_at - to_microseconds(elapsed_ms * 1000) AS started_at
    FROM job_reports WHERE elapsed_ms > 0
)
SELECT a.report_id, b.report_id AS other_report_id, workspace_id, job_id,
    a.worker_id, b.worker_id AS other_worker_id,
    greatest(a.started_at, b.started_at) AS overlap_from,
    least(a.reported_at, b.reported_at) AS overlap_to
FROM calls a JOIN calls b USING (workspace_id, job_id)
WHERE a.report_id < b.report_id AND a.worker_id <> b.worker_id AND overlap_from < overlap_to
