-- One row per element of the findings array of each findings export.
WITH d AS (
  SELECT file_name, load_timestamp, json_extract(payload, '$.findings') AS arr
  FROM scan_export
  WHERE starts_with(regexp_extract(file_name, '[^/]*$'), 'findings-finding-data-full-')
), e AS (
  SELECT file_name, load_timestamp, unnest(range(json_array_length(arr)::BIGINT)) AS i, arr
  FROM d WHERE json_type(arr) = 'ARRAY'
)
SELECT file_name, load_timestamp, CAST(i AS INTEGER) AS pos,
       json_extract_string(arr, '$[' || i || '].finding_key') AS finding_key,
       json_extract_string(arr, '$[' || i || '].severity') AS severity,
       json_extract(arr, '$[' || i || ']')::VARCHAR AS element
FROM e
