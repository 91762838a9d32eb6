SELECT q.workspace_id, job_id,
    count(h.document_id) AS n_hit_rows,
    count(DISTINCT h.document_id) AS n_documents,
    count(DISTINCT h.document_id) FILTER (d.document_id IS NULL) AS n_deleted,
    max(fetched_at) AS last_fetched_at,
    CASE WHEN q.search_id IS NULL THEN 'no_search'
         WHEN n_deleted > 0 THEN 'deleted_documents'
         WHEN n_hit_rows > 0 THEN 'ok'
         WHEN s.search_id IS NOT NULL THEN 'stored_criteria'
         ELSE 'no_hits' END AS finding
FROM job_queue q
LEFT JOIN search_hits h ON h.workspace_id = q.workspace_id AND h.search_id = q.search_id
LEFT JOIN case_documents d ON d.workspace_id = h.workspace_id AND d.document_id = h.document_id
LEFT JOIN saved_searches s ON s.workspace_id = q.workspace_id AND s.search_id = q.search_id
GROUP BY q.workspace_id, job_id, q.search_id, s.search_id
