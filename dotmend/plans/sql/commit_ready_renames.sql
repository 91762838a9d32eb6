SELECT f.* REPLACE (coalesce(ready_name, f.filename) AS filename)
FROM file_catalog f
LEFT JOIN (
    SELECT workspace_id, file_id, arg_max(filename, job_id) AS ready_name
    FROM items WHERE status = 3 GROUP BY ALL
) USING (workspace_id, file_id)
