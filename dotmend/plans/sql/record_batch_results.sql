SELECT * FROM items WHERE status <> 1
UNION ALL
SELECT workspace_id, job_id, file_id, coalesce(new_filename, filename), location,
    CASE WHEN failure IS NULL THEN 3 ELSE 5 END, failure
FROM items JOIN verdicts USING (filename, location)
WHERE status = 1
