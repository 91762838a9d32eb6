SELECT workspace_id, job_id, file_id, filename, location, 1 AS status
FROM pending
WHERE place <= 5000
