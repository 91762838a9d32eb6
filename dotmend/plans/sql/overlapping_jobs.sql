WITH wanted AS (
    SELECT workspace_id, job_id, file_id, count(*) OVER (PARTITION BY workspace_id, job_id) AS n
    FROM job_files
)
SELECT workspace_id, a.job_id, b.job_id AS other_job_id, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS overlap
FROM wanted a JOIN wanted b USING (workspace_id, file_id)
WHERE a.job_id < b.job_id
GROUP BY workspace_id, a.job_id, b.job_id, a.n, b.n
