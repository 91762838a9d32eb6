WITH checked AS (
    SELECT f.workspace_id, file_id, unnest([
        CASE WHEN filename IS NULL THEN 'no_filename' END,
        CASE WHEN length(regexp_replace(filename, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 200
             THEN 'name_too_long' END,
        CASE WHEN coalesce(location, '') = '' THEN 'no_location' END,
        CASE WHEN length(regexp_replace(location, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 2000
             THEN 'location_too_long' END,
        CASE WHEN file_type IS NULL THEN 'no_type' END,
        CASE WHEN d.document_id IS NULL THEN 'no_document' END]) AS rule
    FROM file_catalog f
    LEFT JOIN case_documents d ON d.workspace_id = f.workspace_id AND d.document_id = f.document_id
)
SELECT * FROM checked WHERE rule IS NOT NULL
