WITH decided AS (
    SELECT workspace_id, file_id, filename,
        CASE WHEN rtrim(suffix, E' \t\r\n')
                  IN ('', 'bmp', 'gif', 'jpeg', 'jpg', 'pdf', 'png', 'tif', 'tiff')
             THEN regexp_replace(filename, '\.[^.]*$', '')
             ELSE filename END AS rest,
        CASE WHEN regexp_matches(rest, if(detected = 'jpg', '\.jpe?g$', '\.tiff?$'), 'i') THEN rest
             ELSE rest || '.' || detected END AS proposed,
        length(regexp_replace(proposed, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) <= 200 AS fits
    FROM files JOIN stored USING (location)
    WHERE is_image AND detected <> '' AND detected <> claimed
)
SELECT workspace_id, file_id, filename AS old_filename,
    CASE WHEN fits THEN proposed END AS new_filename,
    CASE WHEN NOT fits THEN 'name_too_long' END AS error
FROM decided
