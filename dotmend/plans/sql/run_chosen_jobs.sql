WITH chosen AS (
    SELECT workspace_id, job_id FROM job_queue WHERE status NOT IN (4, 5)
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY created_on, job_id) = 1
),
offers AS (
    SELECT workspace_id, job_id, file_id, if(status = 3, i.filename, new_filename) AS offer
    FROM items i JOIN verdicts USING (filename, location)
    WHERE status IN (0, 1, 3)
    UNION ALL
    SELECT workspace_id, job_id, file_id, new_filename
    FROM served_files ANTI JOIN items USING (workspace_id, job_id, file_id)
),
accepted AS (FROM offers SEMI JOIN chosen USING (workspace_id, job_id) WHERE offer IS NOT NULL)
SELECT workspace_id, file_id, coalesce(offer, filename) AS filename, job_id AS applied_job_id
FROM file_catalog LEFT JOIN accepted USING (workspace_id, file_id)
