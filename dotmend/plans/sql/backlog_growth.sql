WITH days AS (
    SELECT workspace_id, added_on::DATE AS added_day, count(*) AS n_images,
        count(*) FILTER (dotless) AS n_dotless
    FROM files WHERE is_image AND added_on IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(n_dotless) OVER so_far)::BIGINT AS backlog,
    sum(n_dotless) OVER seven_days / sum(n_images) OVER seven_days AS week_rate
FROM days
WINDOW so_far AS (PARTITION BY workspace_id ORDER BY added_day),
    seven_days AS (so_far RANGE INTERVAL 6 DAYS PRECEDING)
