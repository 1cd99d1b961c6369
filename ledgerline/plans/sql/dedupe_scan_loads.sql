-- Latest load per export file, loads and whether all loads hold the same payload.
SELECT file_name, max(load_timestamp) AS load_timestamp, count(*) AS loads,
       min(payload) = max(payload) AS same_payload
FROM scan_export GROUP BY file_name
