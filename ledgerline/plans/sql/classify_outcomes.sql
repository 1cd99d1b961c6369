-- A call fails unless it is a 200 whose JSON-object body (if any) has success = true.
SELECT update_id, response_status,
       coalesce(response_status <> 200, true)
       OR (coalesce(json_valid(response_json), false) AND coalesce(regexp_matches(response_json, '^\s*\{'), false)
           AND coalesce(CASE WHEN json_valid(response_json) AND response_json <> '' THEN json_extract(response_json, '$.success')::VARCHAR END <> 'true', true)) AS failed
FROM api_audit_log
