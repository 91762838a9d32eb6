SELECT coalesce(nullif(regexp_extract(f.location, '^\\\\[^\\]+\\[^\\]+'), ''), 'other') AS share,
    count(*) AS n_files,
    count(*) - count(s.location) AS n_missing,
    count(s.location) - count(s.content) AS n_locked,
    (n_missing + n_locked) / n_files AS failure_rate
FROM file_catalog f LEFT JOIN file_store s ON s.location = f.location
GROUP BY 1
