WITH settled AS (
    SELECT q.* REPLACE (
        CASE WHEN owner_id IS NULL OR q.status IN (4, 5) THEN q.status
             WHEN p.place IS NOT NULL THEN 2
             ELSE 4 END AS status)
    FROM job_queue q LEFT JOIN (FROM pending WHERE place = 1) p USING (workspace_id, job_id)
)
SELECT * FROM settled WHERE status <> 4
