SELECT workspace_id, document_id,
    count(file_id) AS n_images,
    count(*) FILTER (dotless) AS n_dotless,
    count(*) FILTER (
        dotless AND detected <> ''
        AND length(regexp_replace(filename, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) <= 196
    ) AS n_fixable,
    CASE WHEN n_images = 0 THEN 'no_images'
         WHEN n_dotless = 0 THEN 'ready'
         WHEN n_fixable = n_dotless THEN 'fixable'
         ELSE 'blocked' END AS readiness,
    count(DISTINCT nullif(detected, '')) = 2 AS mixed_types
FROM case_documents
LEFT JOIN (FROM files WHERE is_image) USING (workspace_id, document_id)
LEFT JOIN stored USING (location)
GROUP BY 1, 2
