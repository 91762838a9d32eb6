SELECT f.* REPLACE (coalesce(s.new_filename, f.filename) AS filename)
FROM file_catalog f
LEFT JOIN searched s USING (workspace_id, file_id)
