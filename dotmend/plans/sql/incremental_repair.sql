SELECT workspace_id, file_id, change_id, c.filename AS old_filename, new_filename, failure AS error
FROM (FROM last_changes SEMI JOIN hits USING (workspace_id, document_id)) c
JOIN verdicts v ON v.filename = c.filename AND v.location IS NOT DISTINCT FROM c.location
WHERE change_kind <> 'delete' AND file_type IN (1, 3) AND NOT contains(c.filename, '.')
