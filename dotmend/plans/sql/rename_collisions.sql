WITH final AS (
    SELECT f.workspace_id, f.file_id, f.document_id, c.new_filename,
        translate(coalesce(c.new_filename, f.filename),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM file_catalog f LEFT JOIN candidates c USING (workspace_id, file_id)
)
SELECT workspace_id, mine.file_id, document_id, mine.new_filename, count(*) AS n_others,
    min(theirs.file_id) AS other_file_id
FROM final mine JOIN final theirs USING (workspace_id, document_id, folded)
WHERE mine.new_filename IS NOT NULL AND theirs.file_id <> mine.file_id
GROUP BY ALL
