WITH accepted AS (
    FROM first_requests ANTI JOIN (FROM job_queue WHERE status <> 4) USING (workspace_id, job_id)
)
SELECT workspace_id, job_id, search_id,
    count(DISTINCT document_id) AS n_documents,
    count(new_filename) FILTER (detected = 'jpg') AS n_jpg,
    count(new_filename) FILTER (detected = 'tif') AS n_tif,
    count(new_filename) FILTER (detected = '') AS n_unknown,
    count(failure) AS n_failed
FROM accepted
LEFT JOIN hits USING (workspace_id, search_id)
LEFT JOIN candidates USING (workspace_id, document_id)
GROUP BY ALL
