WITH counted AS (SELECT *, count(*) OVER (PARTITION BY workspace_id, job_id) AS n FROM pending)
SELECT p.workspace_id, job_id, p.file_id, new_filename, failure AS error,
    failure IS NULL AND f.file_id IS NOT NULL AS applied, greatest(n - 10, 0) AS n_left
FROM counted p
JOIN verdicts USING (filename, location)
LEFT JOIN file_catalog f ON f.workspace_id = p.workspace_id AND f.file_id = p.file_id
WHERE place <= 10
