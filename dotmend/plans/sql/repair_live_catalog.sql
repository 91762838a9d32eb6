WITH first_pass AS (
    SELECT DISTINCT workspace_id, file_id, filename AS original, new_filename, failure
    FROM served_files
),
passes AS (
    SELECT m.*,
        CASE WHEN m.filename = p.original THEN p.new_filename END AS first_name,
        CASE WHEN p.failure IS NULL AND d.document_id IS NOT NULL AND file_type IN (1, 3)
              AND NOT contains(m.filename, '.') THEN v.new_filename END AS second_name
    FROM merged_catalog m
    LEFT JOIN first_pass p ON p.workspace_id = m.workspace_id AND p.file_id = m.file_id
    LEFT JOIN (SELECT DISTINCT workspace_id, document_id FROM job_documents) d
        ON d.workspace_id = m.workspace_id AND d.document_id = m.document_id
    LEFT JOIN verdicts v ON v.filename = m.filename AND v.location = m.location
)
SELECT * EXCLUDE (first_name, second_name)
    REPLACE (coalesce(first_name, second_name, filename) AS filename),
    CASE WHEN first_name IS NOT NULL THEN 1 WHEN second_name IS NOT NULL THEN 2 END AS repaired_in
FROM passes
