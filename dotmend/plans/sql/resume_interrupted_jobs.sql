WITH offers AS (
    SELECT workspace_id, job_id, file_id,
        CASE WHEN status = 3 THEN filename WHEN status IN (0, 1) THEN new_filename END AS offer
    FROM items JOIN verdicts USING (filename, location) JOIN open_jobs USING (workspace_id, job_id)
)
SELECT workspace_id, file_id, coalesce(best, filename) AS filename, applied_job_id
FROM file_catalog
LEFT JOIN (
    SELECT workspace_id, file_id, arg_max(offer, job_id) AS best, max(job_id) AS applied_job_id
    FROM offers WHERE offer IS NOT NULL GROUP BY ALL
) USING (workspace_id, file_id)
