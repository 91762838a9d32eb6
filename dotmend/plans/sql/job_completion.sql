SELECT workspace_id, job_id,
    count(*) FILTER (i.status = 0) AS n_pending,
    count(*) FILTER (i.status IN (1, 3)) AS n_in_flight,
    count(*) FILTER (i.status = 5) AS n_error,
    CASE WHEN n_pending > 0 THEN 2 ELSE 4 END AS status
FROM job_queue LEFT JOIN items i USING (workspace_id, job_id)
GROUP BY 1, 2
