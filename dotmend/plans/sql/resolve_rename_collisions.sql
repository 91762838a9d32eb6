WITH planned AS (
    SELECT f.workspace_id, f.file_id, f.document_id, f.filename, c.detected, c.new_filename,
        translate(coalesce(c.new_filename, f.filename),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM file_catalog f LEFT JOIN candidates c USING (workspace_id, file_id)
),
colliding AS (
    FROM planned
    QUALIFY new_filename IS NOT NULL
        AND count(*) OVER (PARTITION BY workspace_id, document_id, folded) > 1
),
endings AS (
    SELECT *, repeat('_', underscores) || file_id || '.' || detected AS ending
    FROM (SELECT *, unnest(range(1, 10)) AS underscores FROM colliding)
),
attempts AS (
    SELECT workspace_id, file_id, document_id, new_filename AS planned_filename, underscores,
        arg_max(left(filename, kept) || ending, kept) AS attempt
    FROM (SELECT *, unnest(range(length(filename) + 1)) AS kept FROM endings)
    WHERE length(regexp_replace(left(filename, kept) || ending,
                                '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) <= 200
    GROUP BY ALL
)
SELECT workspace_id, file_id, document_id, planned_filename,
    arg_min(attempt, underscores) AS new_filename
FROM attempts a
ANTI JOIN planned p ON p.workspace_id = a.workspace_id AND p.document_id = a.document_id
    AND p.folded = translate(attempt, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
