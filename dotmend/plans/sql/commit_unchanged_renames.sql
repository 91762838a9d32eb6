WITH compared AS (
    SELECT i.workspace_id, job_id, i.file_id, i.filename,
        CASE WHEN f.file_id IS NULL THEN 'deleted'
             WHEN f.filename = i.filename AND contains(i.filename, '.') THEN 'already_applied'
             WHEN f.filename IS DISTINCT FROM regexp_replace(i.filename, '\.[^.]*$', '')
             THEN 'renamed'
             WHEN f.location IS DISTINCT FROM i.location THEN 'moved' END AS finding
    FROM items i
    LEFT JOIN file_catalog f ON f.workspace_id = i.workspace_id AND f.file_id = i.file_id
    WHERE status = 3
)
SELECT workspace_id, job_id, file_id, filename,
    CASE WHEN finding IS NOT NULL THEN finding
         WHEN job_id = max(job_id) OVER (PARTITION BY workspace_id, file_id, finding) THEN 'applied'
         ELSE 'superseded' END AS outcome
FROM compared
