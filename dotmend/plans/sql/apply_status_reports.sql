SELECT q.* REPLACE (coalesce(r.status, q.status) AS status)
FROM job_queue q
LEFT JOIN (FROM reports WHERE status IS NOT NULL) r
    ON r.workspace_id = q.workspace_id AND r.job_id = q.job_id AND r.worker_id = q.owner_id
   AND r.reported_at >= q.created_on
QUALIFY row_number() OVER (
    PARTITION BY q.workspace_id, q.job_id ORDER BY reported_at DESC, report_id DESC) = 1
