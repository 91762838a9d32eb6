SELECT f.* REPLACE (coalesce(new_filename, f.filename) AS filename)
FROM file_catalog f
LEFT JOIN (SELECT DISTINCT workspace_id, file_id, new_filename FROM job_files)
    USING (workspace_id, file_id)
