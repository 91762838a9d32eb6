WITH decided AS (
    SELECT *,
        CASE WHEN detected = '' THEN filename ELSE filename || '.' || detected END AS proposed,
        CASE WHEN detected IS NULL THEN 'unreadable'
             WHEN length(regexp_replace(proposed, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 200
             THEN 'name_too_long'
             WHEN detected = '' THEN 'unknown_type' END AS error
    FROM candidates
)
SELECT workspace_id, file_id, CASE WHEN error IS NULL THEN proposed ELSE filename END AS filename,
    error
FROM decided
