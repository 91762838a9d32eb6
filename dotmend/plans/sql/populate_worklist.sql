SELECT * FROM items
UNION ALL
SELECT workspace_id, job_id, file_id, filename, location, 0, NULL
FROM job_files ANTI JOIN items USING (workspace_id, job_id, file_id)
