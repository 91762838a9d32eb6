WITH usual AS (
    SELECT location, suffix AS usual_extension
    FROM files WHERE suffix <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, suffix) = 1
)
SELECT location, count(*) AS n_files, count(DISTINCT workspace_id) AS n_workspaces,
    count(*) FILTER (dotless) AS n_dotless, count(DISTINCT nullif(suffix, '')) AS n_extensions,
    usual_extension
FROM files LEFT JOIN usual USING (location)
WHERE location <> ''
GROUP BY location, usual_extension
HAVING count(*) >= 2
