WITH staged AS (
    SELECT *, CASE WHEN status = 3 THEN regexp_replace(filename, '\.[^.]*$', '')
                   ELSE filename END AS staged_name
    FROM items WHERE status IN (0, 1, 3)
)
SELECT s.workspace_id, job_id, s.file_id,
    CASE WHEN f.file_id IS NULL THEN 'deleted'
         WHEN f.filename IS DISTINCT FROM staged_name THEN 'renamed'
         WHEN f.location IS DISTINCT FROM s.location THEN 'moved' END AS finding,
    staged_name, f.filename AS catalog_name
FROM staged s
LEFT JOIN file_catalog f ON f.workspace_id = s.workspace_id AND f.file_id = s.file_id
WHERE finding IS NOT NULL
