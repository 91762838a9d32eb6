WITH unfinished AS (SELECT * FROM items WHERE status IN (0, 1, 3))
SELECT u.workspace_id, u.job_id, u.file_id, u.status,
    CASE q.status WHEN 4 THEN 'complete' WHEN 5 THEN 'error' ELSE 'purged' END AS job_state,
    coalesce(f.dotless, false) AS needs_repair,
    EXISTS (
        SELECT 1 FROM unfinished o JOIN open_jobs USING (workspace_id, job_id)
        WHERE o.workspace_id = u.workspace_id AND o.file_id = u.file_id) AS staged_elsewhere
FROM unfinished u
LEFT JOIN job_queue q USING (workspace_id, job_id)
LEFT JOIN files f USING (workspace_id, file_id)
WHERE q.status IS NULL OR q.status IN (4, 5)
