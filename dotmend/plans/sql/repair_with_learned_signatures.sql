WITH decided AS (
    SELECT workspace_id, file_id, filename,
        coalesce(nullif(detected, ''), d.extension) AS ending,
        coalesce(filename || '.' || ending, filename) AS proposed,
        CASE WHEN detected IS NULL THEN 'unreadable'
             WHEN length(regexp_replace(proposed, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 200
             THEN 'name_too_long'
             WHEN ending IS NULL THEN 'unknown_type' END AS error
    FROM candidates
    LEFT JOIN file_store USING (location)
    LEFT JOIN discovered_signatures d ON starts_with(hex(content), d.signature)
)
SELECT workspace_id, file_id, filename AS old_filename,
    CASE WHEN error IS NULL THEN proposed END AS new_filename, error
FROM decided
