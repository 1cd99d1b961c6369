-- Calls per outbox row, latest call time and whether a latest call failed.
WITH c AS (
  SELECT update_id, row_cre_dt,
         coalesce(response_status <> 200, true)
         OR (coalesce(json_valid(response_json), false) AND coalesce(regexp_matches(response_json, '^\s*\{'), false)
             AND coalesce(CASE WHEN json_valid(response_json) AND response_json <> '' THEN json_extract(response_json, '$.success')::VARCHAR END <> 'true', true)) AS failed
  FROM api_audit_log WHERE update_id IS NOT NULL
), a AS (
  SELECT update_id, count(*) AS calls, max(row_cre_dt) AS last_call FROM c GROUP BY update_id
), l AS (
  SELECT c.update_id, bool_or(c.failed) AS last_failed
  FROM c JOIN a ON c.update_id = a.update_id AND c.row_cre_dt = a.last_call GROUP BY c.update_id
)
SELECT o.update_id, o.contactid, coalesce(a.calls, 0) AS calls, a.last_call, l.last_failed
FROM contact_outbox o LEFT JOIN a ON o.update_id = a.update_id LEFT JOIN l ON o.update_id = l.update_id
