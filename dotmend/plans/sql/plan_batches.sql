SELECT workspace_id, job_id, ((place + 4999) // 5000)::INTEGER AS batch_no,
    min(file_id) AS first_file_id, max(file_id) AS last_file_id, count(*) AS n_files,
    count(DISTINCT location) AS n_locations
FROM pending
GROUP BY ALL
