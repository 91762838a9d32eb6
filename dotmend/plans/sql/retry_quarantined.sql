SELECT i.workspace_id, job_id, i.file_id, error AS old_error,
    CASE WHEN f.file_id IS NULL THEN 'deleted'
         WHEN NOT dotless THEN 'not_needed'
         ELSE coalesce(failure, 'renamed') END AS outcome,
    CASE WHEN outcome = 'renamed' THEN v.new_filename END AS new_filename
FROM items i
LEFT JOIN files f ON f.workspace_id = i.workspace_id AND f.file_id = i.file_id
LEFT JOIN verdicts v ON v.filename = f.filename AND v.location IS NOT DISTINCT FROM f.location
WHERE status = 5
