-- Failed calls and contacts per response status and error code.
WITH f AS (
  SELECT row_number() OVER () AS call, *,
         CASE WHEN json_valid(response_json) THEN response_json::JSON END AS body
  FROM api_audit_log
  WHERE coalesce(response_status <> 200, true)
     OR (json_valid(response_json) AND json_type(response_json) = 'OBJECT'
         AND coalesce(json_extract(response_json, '$.success')::VARCHAR <> 'true', true))
), o AS (
  SELECT call, unnest(CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                           WHEN json_type(body, '$.errors') = 'ARRAY'
                           THEN json_extract(body, '$.errors[*]') END) AS item FROM f
), k AS (
  SELECT DISTINCT call, json_extract_string(item, m) AS code
  FROM o, (VALUES ('$.errorCode'), ('$.statusCode')) t(m)
  WHERE json_type(item, m) = 'VARCHAR'
), c AS (
  SELECT call, unnest(CASE WHEN json_type(request_json) = 'ARRAY'
                           THEN json_extract(request_json, '$[*]')
                           ELSE [request_json::JSON] END) AS item FROM f
)
SELECT response_status, code AS error_code, count(DISTINCT call) AS calls,
       count(DISTINCT CASE WHEN json_type(item, '$.CONTACTID') = 'VARCHAR'
                           THEN json_extract_string(item, '$.CONTACTID') END) AS contacts,
       min(row_cre_dt) AS first_call, max(row_cre_dt) AS last_call
FROM f LEFT JOIN k USING (call) LEFT JOIN c USING (call)
GROUP BY 1, 2
