WITH listed AS (
    SELECT location, size_bytes FROM file_store UNION SELECT location, size_bytes FROM share_scan
),
missing AS (FROM file_catalog ANTI JOIN listed USING (location) WHERE location <> ''),
matches AS (
    SELECT DISTINCT m.location, o.location AS orphan
    FROM missing m
    JOIN (FROM listed ANTI JOIN file_catalog USING (location)) o
        ON o.size_bytes = m.size_bytes
        AND string_split(o.location, '\')[-1] = nullif(string_split(m.location, '\')[-1], '')
),
found AS (
    SELECT location, count(*) AS n_matches,
        CASE WHEN count(*) = 1 AND max(n_claims) = 1 THEN max(orphan) END AS new_location
    FROM (SELECT *, count(*) OVER (PARTITION BY orphan) AS n_claims FROM matches)
    GROUP BY location
)
SELECT location, count(*) AS n_references, coalesce(n_matches, 0) AS n_matches,
    CASE WHEN found.n_matches IS NULL THEN 'not_found'
         WHEN new_location IS NOT NULL THEN 'proposed'
         ELSE 'ambiguous' END AS outcome,
    new_location
FROM missing LEFT JOIN found USING (location)
GROUP BY location, found.n_matches, new_location
