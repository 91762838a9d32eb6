SELECT DISTINCT request_id, workspace_id, job_id, q.status IS NULL AS can_submit
FROM job_requests LEFT JOIN job_queue q USING (workspace_id, job_id)
