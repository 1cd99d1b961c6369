-- Response bodies made valid JSON: invalid text wrapped as {"raw": ...}.
SELECT update_id, response_status,
       CASE WHEN response_json IS NULL THEN NULL
            WHEN json_valid(response_json) AND response_json <> '' THEN response_json
            ELSE json_object('raw', response_json)::VARCHAR END AS body
FROM api_audit_log
