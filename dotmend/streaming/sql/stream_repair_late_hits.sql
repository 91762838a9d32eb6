SELECT workspace_id, file_id, new_filename, failure AS error FROM candidates
