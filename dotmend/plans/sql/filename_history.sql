WITH states AS (
    SELECT DISTINCT workspace_id, file_id, changed_at, change_id,
        change_kind <> 'delete' AS present, filename
    FROM catalog_changes
    UNION ALL
    SELECT workspace_id, file_id, NULL, NULL, true, filename FROM file_catalog
),
turns AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY workspace_id, file_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY present IS DISTINCT FROM lag(present) OVER w
         OR filename IS DISTINCT FROM lag(filename) OVER w
)
SELECT workspace_id, file_id, (sum(present::INTEGER) OVER w)::INTEGER AS version_no, filename,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM turns
WINDOW w AS (PARTITION BY workspace_id, file_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY present
