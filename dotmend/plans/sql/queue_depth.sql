SELECT CASE grouping(workspace_id, owner_id, status)
            WHEN 3 THEN 'workspace' WHEN 5 THEN 'owner' WHEN 6 THEN 'status'
            ELSE 'all' END AS level,
    coalesce(workspace_id, owner_id, status) AS group_id,
    count(*) AS n_jobs,
    count(*) FILTER (status NOT IN (4, 5)) AS n_open,
    count(*) FILTER (status = 0) AS n_waiting
FROM job_queue
GROUP BY GROUPING SETS ((), (workspace_id), (owner_id), (status))
