WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY file_id)
            - row_number() OVER (PARTITION BY workspace_id, dotless ORDER BY file_id) AS island
    FROM files WHERE is_image
)
SELECT workspace_id, min(file_id) AS first_file_id, max(file_id) AS last_file_id,
    count(*) AS n_files, count(DISTINCT document_id) AS n_documents, min(added_on) AS first_added_on
FROM islands
WHERE dotless
GROUP BY workspace_id, island
HAVING count(*) >= 10
