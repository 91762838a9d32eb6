WITH compared AS (
    SELECT coalesce(f.location, s.location) AS location,
        CASE WHEN count(s.location) = 0 THEN 'missing'
             WHEN count(f.location) = 0 THEN 'orphan'
             WHEN count(s.content) = 0 THEN 'locked'
             WHEN bool_or(f.size_bytes <> s.size_bytes) THEN 'size_differs' END AS finding,
        count(f.location) AS n_references, max(s.size_bytes) AS stored_bytes
    FROM file_catalog f FULL JOIN file_store s ON s.location = f.location
    GROUP BY 1
)
SELECT * FROM compared WHERE location IS NOT NULL AND finding IS NOT NULL
