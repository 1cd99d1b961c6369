-- Calls, records, array calls and failures per day and status.
SELECT CAST(row_cre_dt AS DATE) AS day, response_status, count(*) AS calls,
       count(DISTINCT update_id) AS records,
       count(*) FILTER (WHERE update_id IS NULL) AS array_calls,
       count(*) FILTER (WHERE coalesce(response_status <> 200, true)
           OR (coalesce(json_valid(response_json), false) AND coalesce(regexp_matches(response_json, '^\s*\{'), false)
               AND coalesce(CASE WHEN json_valid(response_json) AND response_json <> '' THEN json_extract(response_json, '$.success')::VARCHAR END <> 'true', true))) AS failed
FROM api_audit_log GROUP BY 1, 2
