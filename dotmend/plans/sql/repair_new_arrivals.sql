SELECT DISTINCT workspace_id, file_id, filename AS old_filename, new_filename, failure AS error
FROM served_files
