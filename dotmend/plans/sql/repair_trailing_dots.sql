WITH decided AS (
    SELECT workspace_id, file_id, filename, hex(content) AS bytes,
        CASE WHEN bytes LIKE 'FFD8FF%' THEN 'jpg'
             WHEN regexp_matches(bytes, '^(49492A|49492B00|4D4D002A)') THEN 'tif'
             WHEN bytes LIKE '89504E47%' THEN 'png'
             WHEN bytes LIKE '25504446%' THEN 'pdf' END AS extension,
        CASE WHEN bytes IS NULL THEN 'unreadable'
             WHEN extension IS NULL THEN 'unknown_type'
             WHEN length(regexp_replace(filename || extension,
                                        '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 200
             THEN 'name_too_long' END AS error
    FROM files LEFT JOIN file_store USING (location)
    WHERE is_image AND regexp_full_match(filename, '[^.]*\.')
)
SELECT workspace_id, file_id, filename AS old_filename,
    CASE WHEN error IS NULL THEN filename || extension END AS new_filename, error
FROM decided
