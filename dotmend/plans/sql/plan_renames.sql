SELECT workspace_id, file_id, filename AS old_filename, new_filename
FROM candidates
WHERE failure IS NULL
