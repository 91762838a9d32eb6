SELECT workspace_id, file_id, filename, claimed, detected,
    CASE WHEN detected <> '' AND detected <> claimed THEN 'wrong'
         WHEN detected = '' AND claimed IN ('jpg', 'tif') THEN 'unconfirmed' END AS finding
FROM files JOIN stored USING (location)
WHERE finding IS NOT NULL
