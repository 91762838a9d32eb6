WITH at_start AS (SELECT * FROM job_queue WHERE status <> 4)
SELECT * FROM at_start
UNION ALL
SELECT workspace_id, job_id, search_id, 0, NULL, requested_at, requested_at
FROM job_requests ANTI JOIN at_start USING (workspace_id, job_id)
QUALIFY row_number() OVER (PARTITION BY workspace_id, job_id ORDER BY request_id) = 1
