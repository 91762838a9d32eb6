WITH counted AS (
    SELECT workspace_id, rpad(hex(content), 8, '0') AS signature, count(*) AS n_files,
        min(file_id) AS example_file_id
    FROM files JOIN stored USING (location)
    WHERE is_image AND dotless AND detected = ''
    GROUP BY ALL
)
SELECT workspace_id, signature,
    row_number() OVER (PARTITION BY workspace_id ORDER BY n_files DESC, signature)::INT AS place,
    n_files, example_file_id
FROM counted
QUALIFY place <= 10
