SELECT * FROM job_queue
UNION ALL
SELECT workspace_id, job_id, search_id, 0, NULL, TIMESTAMP '2025-08-01', TIMESTAMP '2025-08-01'
FROM first_requests ANTI JOIN job_queue USING (workspace_id, job_id)
