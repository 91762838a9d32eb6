WITH stranded AS (
    SELECT workspace_id, file_id
    FROM items LEFT JOIN (SELECT *, true AS is_open FROM open_jobs) USING (workspace_id, job_id)
    WHERE status IN (0, 1, 3)
    GROUP BY workspace_id, file_id
    HAVING count(is_open) = 0
)
SELECT workspace_id, file_id, f.filename AS old_filename, new_filename, failure AS error
FROM files f
JOIN stranded USING (workspace_id, file_id)
JOIN verdicts v ON v.filename = f.filename AND v.location IS NOT DISTINCT FROM f.location
WHERE dotless
