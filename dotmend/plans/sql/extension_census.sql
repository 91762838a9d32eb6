WITH census AS (
    SELECT workspace_id, is_image,
        CASE WHEN filename IS NULL THEN 'unnamed'
             WHEN dotless THEN 'dotless'
             WHEN suffix = '' THEN 'trailing_dot'
             ELSE 'extension' END AS name_kind,
        coalesce(suffix, '') AS extension,
        count(*) AS n_files,
        coalesce(sum(size_bytes) FILTER (size_bytes > 0), 0)::BIGINT AS total_bytes
    FROM files GROUP BY ALL
)
SELECT *, n_files / sum(n_files) OVER (PARTITION BY workspace_id) AS fraction FROM census
