SELECT f.* REPLACE (coalesce(c.new_filename, f.filename) AS filename)
FROM file_catalog f
LEFT JOIN candidates c USING (workspace_id, file_id)
WHERE f.workspace_id IN (SELECT workspace_id FROM workspaces WHERE is_active)
