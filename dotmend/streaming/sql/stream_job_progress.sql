SELECT workspace_id, job_id, count(*) AS n_calls, count(error_text) AS n_errors,
    coalesce(sum(batch_files) FILTER (error_text IS NULL), 0)::BIGINT AS n_files,
    last(status ORDER BY reported_at, report_id) FILTER (status IS NOT NULL) AS last_status,
    last(worker_id ORDER BY reported_at, report_id) AS last_worker_id,
    max(reported_at) AS last_report_at
FROM job_reports
GROUP BY ALL
