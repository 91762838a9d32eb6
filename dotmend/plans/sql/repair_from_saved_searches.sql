SELECT workspace_id, file_id, filename AS old_filename, new_filename, failure AS error
FROM (
    SELECT f.*, v.new_filename, v.failure
    FROM files f
    JOIN verdicts v ON v.filename = f.filename AND v.location IS NOT DISTINCT FROM f.location
    WHERE is_image AND dotless
)
SEMI JOIN (FROM saved_hits SEMI JOIN open_jobs USING (workspace_id, search_id))
    USING (workspace_id, document_id)
