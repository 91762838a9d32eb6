SELECT workspace_id, workspace_name,
    count(f.file_id) AS n_files,
    count(*) FILTER (f.is_image) AS n_images,
    count(*) FILTER (f.is_image AND f.dotless) AS n_dotless,
    count(c.file_id) AS n_candidates,
    count(*) FILTER (failure = 'unreadable') AS n_unreadable,
    count(*) FILTER (failure = 'name_too_long') AS n_too_long,
    count(new_filename) FILTER (detected = 'jpg') AS n_jpg,
    count(new_filename) FILTER (detected = 'tif') AS n_tif,
    count(new_filename) FILTER (detected = '') AS n_unknown
FROM files f
LEFT JOIN candidates c USING (workspace_id, file_id)
FULL JOIN workspaces USING (workspace_id)
GROUP BY ALL
