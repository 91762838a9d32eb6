SELECT workspace_id, file_id, filename, location, failure AS error
FROM candidates
WHERE failure IS NOT NULL
