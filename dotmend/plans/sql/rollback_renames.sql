WITH flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM items i
        WHERE i.workspace_id = f.workspace_id AND i.file_id = f.file_id AND i.filename = f.filename
          AND i.status IN (3, 4) AND contains(i.filename, '.')) AS restored
    FROM file_catalog f
)
SELECT workspace_id, file_id,
    CASE WHEN restored THEN regexp_replace(filename, '\.[^.]*$', '') ELSE filename END AS filename,
    restored
FROM flagged
