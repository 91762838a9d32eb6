-- Terms that the other statements share. To count UTF-16 units, a character beyond U+FFFF is
-- replaced by two letters.
WITH
-- Stored files with their extension: empty if unknown, null if unreadable.
stored AS (
    SELECT *,
        CASE WHEN hex(content) LIKE 'FFD8FFE0%' THEN 'jpg'
             WHEN hex(content) LIKE '49492A%' THEN 'tif'
             WHEN content IS NOT NULL THEN '' END AS detected
    FROM file_store
),
-- What a repair makes of each name and location that occurs anywhere.
verdicts AS (
    SELECT n.filename, n.location, s.detected,
        CASE WHEN s.detected IS NULL THEN 'unreadable'
             WHEN length(regexp_replace(n.filename || '.' || s.detected,
                                        '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 200
             THEN 'name_too_long' END AS failure,
        CASE WHEN failure IS NULL THEN n.filename || '.' || s.detected END AS new_filename
    FROM (SELECT filename, location FROM file_catalog
          UNION SELECT filename, location FROM job_worklist
          UNION SELECT filename, location FROM catalog_changes) n
    LEFT JOIN stored s USING (location)
),
files AS (
    SELECT *,
        coalesce(file_type IN (1, 3), false) AS is_image,
        coalesce(NOT contains(filename, '.'), false) AS dotless,
        CASE WHEN contains(filename, '.')
             THEN translate(string_split(filename, '.')[-1],
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS suffix,
        CASE suffix WHEN 'jpeg' THEN 'jpg' WHEN 'tiff' THEN 'tif' ELSE suffix END AS claimed
    FROM file_catalog
),
-- Searched files of any type that lack an extension, with their verdicts.
searched AS (
    SELECT f.*, v.detected, v.failure, v.new_filename
    FROM files f
    JOIN verdicts v ON v.filename = f.filename AND v.location IS NOT DISTINCT FROM f.location
    SEMI JOIN search_hits h ON h.workspace_id = f.workspace_id AND h.document_id = f.document_id
    WHERE dotless
),
candidates AS (SELECT * FROM searched WHERE is_image),
hits AS (SELECT DISTINCT workspace_id, search_id, document_id FROM search_hits),
open_jobs AS (SELECT workspace_id, job_id, search_id FROM job_queue WHERE status NOT IN (4, 5)),
-- Each candidate once for every open job that wants it.
job_files AS (
    SELECT j.job_id, c.*
    FROM open_jobs j
    JOIN hits h USING (workspace_id, search_id)
    JOIN candidates c ON c.workspace_id = j.workspace_id AND c.document_id = h.document_id
),
items AS (SELECT DISTINCT * FROM job_worklist),
pending AS (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id ORDER BY file_id) AS place
    FROM items WHERE status = 0
),
saved_hits AS (
    SELECT s.workspace_id, s.search_id, d.document_id
    FROM saved_searches s JOIN case_documents d USING (workspace_id)
    WHERE (s.custodian IS NULL OR d.custodian = s.custodian)
      AND (s.doc_kind IS NULL OR d.doc_kind = s.doc_kind)
      AND (s.title_text IS NULL OR contains(d.title, s.title_text))
      AND (s.dated_from IS NULL OR d.doc_date >= s.dated_from)
      AND (s.dated_to IS NULL OR d.doc_date <= s.dated_to)
),
-- The documents of each open job, whichever kind its search is, and their candidates.
job_documents AS (
    SELECT workspace_id, job_id, document_id
    FROM open_jobs JOIN (FROM hits UNION FROM saved_hits) USING (workspace_id, search_id)
),
served_files AS (
    SELECT d.job_id, f.*, v.failure, v.new_filename
    FROM job_documents d
    JOIN files f USING (workspace_id, document_id)
    JOIN verdicts v ON v.filename = f.filename AND v.location IS NOT DISTINCT FROM f.location
    WHERE dotless AND is_image
),
first_requests AS (
    SELECT * FROM job_requests
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id, job_id ORDER BY requested_at, request_id) = 1
),
reports AS (SELECT DISTINCT * FROM worker_reports),
job_reports AS (SELECT * FROM reports WHERE workspace_id IS NOT NULL AND job_id IS NOT NULL),
last_changes AS (
    SELECT * FROM catalog_changes
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id, file_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged_catalog AS (
    SELECT * FROM file_catalog ANTI JOIN last_changes USING (workspace_id, file_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_kind, changed_at)
    FROM last_changes WHERE change_kind <> 'delete'
),
discovered_signatures AS (
    WITH prefixes AS (
        SELECT nullif(claimed, '') AS label, dotless,
            hex(content[:unnest(range(2, least(octet_length(content), 8) + 1))]) AS signature
        FROM files JOIN file_store USING (location)
        WHERE content IS NOT NULL
    ),
    totals AS (
        SELECT signature, count(label) AS n_examples, count(*) FILTER (dotless) AS n_dotless
        FROM prefixes GROUP BY ALL
    ),
    qualifying AS (
        SELECT signature, label AS extension, n_examples, count(*) AS n_agree, n_dotless
        FROM prefixes JOIN totals USING (signature)
        WHERE label IS NOT NULL AND n_examples >= 20
        GROUP BY signature, label, n_examples, n_dotless
        HAVING 100 * count(*) >= 95 * n_examples
    )
    SELECT * FROM qualifying q
    WHERE NOT EXISTS (
        SELECT 1 FROM qualifying s
        WHERE s.signature <> q.signature AND starts_with(q.signature, s.signature))
)
