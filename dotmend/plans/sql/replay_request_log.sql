WITH ordered AS (
    SELECT *, lag(requested_at) OVER (
        PARTITION BY workspace_id, job_id ORDER BY requested_at, request_id) AS previous_at
    FROM (SELECT DISTINCT * FROM job_requests)
),
decided AS (
    SELECT *, previous_at IS NULL OR EXISTS (
        SELECT 1 FROM reports r
        WHERE r.workspace_id = o.workspace_id AND r.job_id = o.job_id AND r.status = 4
          AND reported_at > previous_at AND reported_at <= requested_at) AS accepted
    FROM ordered o
),
opened AS (
    SELECT *, last_value(CASE WHEN accepted THEN request_id END IGNORE NULLS) OVER (
        PARTITION BY workspace_id, job_id ORDER BY requested_at, request_id) AS opened_by
    FROM decided
)
SELECT o.request_id, o.workspace_id, o.job_id, o.accepted, o.opened_by,
    opener.search_id AS effective_search_id
FROM opened o JOIN ordered opener ON opener.request_id = o.opened_by
