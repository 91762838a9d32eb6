WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id ORDER BY file_id) AS place,
        count(*) OVER (PARTITION BY workspace_id, job_id) AS n
    FROM served_files
),
working AS (
    SELECT workspace_id, job_id, ((place + 4999) // 5000)::INTEGER AS round_no,
        count(new_filename) AS n_renamed, count(failure) AS n_failed, min(n - place) AS n_pending,
        2 AS status
    FROM placed GROUP BY 1, 2, 3
)
SELECT * FROM working
UNION ALL
SELECT workspace_id, job_id, coalesce(max(round_no), 0) + 1, 0, 0, 0, 4
FROM open_jobs LEFT JOIN working USING (workspace_id, job_id)
GROUP BY 1, 2
