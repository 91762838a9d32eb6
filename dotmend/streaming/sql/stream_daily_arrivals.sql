SELECT workspace_id, added_on::DATE AS added_day, count(*) AS n_files,
    count(*) FILTER (is_image) AS n_images, count(*) FILTER (is_image AND dotless) AS n_dotless
FROM files
WHERE added_on IS NOT NULL
GROUP BY ALL
