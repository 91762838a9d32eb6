WITH renamed AS (
    SELECT workspace_id, file_id, new_filename
    FROM last_changes JOIN verdicts USING (filename, location)
    WHERE file_type IN (1, 3) AND NOT contains(filename, '.')
)
SELECT m.* REPLACE (coalesce(new_filename, m.filename) AS filename)
FROM merged_catalog m LEFT JOIN renamed USING (workspace_id, file_id)
