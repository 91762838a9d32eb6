WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (status = 4) OVER (
        PARTITION BY workspace_id, job_id ORDER BY reported_at, report_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_no
    FROM job_reports
),
runs AS (
    SELECT workspace_id, job_id, run_no, min(reported_at) AS first_report_at,
        max(reported_at) FILTER (status = 4) AS completed_at,
        count(*) AS n_calls, count(error_text) AS n_errors,
        lag(completed_at) OVER (PARTITION BY workspace_id, job_id ORDER BY run_no) AS freed_at
    FROM numbered GROUP BY 1, 2, 3
),
submitted AS (
    SELECT *, (
        SELECT min(requested_at) FROM job_requests q
        WHERE q.workspace_id = r.workspace_id AND q.job_id = r.job_id
          AND requested_at <= first_report_at AND (run_no = 1 OR requested_at >= freed_at)
    ) AS submitted_at
    FROM runs r
)
SELECT workspace_id, job_id, run_no::INTEGER AS run_no, submitted_at, first_report_at, completed_at,
    n_calls, n_errors, (epoch_us(completed_at) - epoch_us(submitted_at)) / 1e6 AS turnaround_seconds
FROM submitted
