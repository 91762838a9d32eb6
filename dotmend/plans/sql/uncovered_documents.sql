SELECT workspace_id, document_id, custodian, count(*) AS n_dotless, min(added_on) AS waiting_since
FROM (FROM files ANTI JOIN job_files USING (workspace_id, document_id))
LEFT JOIN case_documents USING (workspace_id, document_id)
WHERE is_image AND dotless AND document_id IS NOT NULL
GROUP BY ALL
