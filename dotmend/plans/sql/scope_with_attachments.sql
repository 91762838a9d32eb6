-- A document has one parent, so a walk that stops at other hits reaches it once, at least depth.
WITH RECURSIVE reached AS (
    SELECT *, 0 AS depth FROM hits
    UNION ALL
    SELECT r.workspace_id, r.search_id, d.document_id, r.depth + 1
    FROM reached r
    JOIN case_documents d ON d.workspace_id = r.workspace_id AND d.parent_id = r.document_id
    ANTI JOIN hits h
        ON h.workspace_id = r.workspace_id AND h.search_id = r.search_id
       AND h.document_id = d.document_id
)
SELECT workspace_id, search_id, document_id, depth, count(file_id) AS n_dotless
FROM reached LEFT JOIN (FROM files WHERE is_image AND dotless) USING (workspace_id, document_id)
GROUP BY ALL
