SELECT 'recent_scans' AS search_name, workspace_id, document_id
FROM case_documents WHERE doc_kind IN ('scan', 'fax') AND doc_date >= DATE '2021-01-01'
UNION ALL
SELECT 'replies', workspace_id, document_id
FROM case_documents WHERE title LIKE 'RE:%'
UNION ALL
SELECT 'loose_non_mail', workspace_id, document_id
FROM case_documents WHERE parent_id IS NULL AND doc_kind <> 'mail'
