-- Findings and assets per owner team, from each asset's latest state.
WITH f AS (
  SELECT * FROM scan_export
  WHERE starts_with(regexp_extract(file_name, '[^/]*$'), 'asset-data-full-')
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY load_timestamp DESC, payload DESC) = 1
), e AS (
  SELECT file_name, load_timestamp, unnest(range(json_array_length(payload, '$.assets')::BIGINT)) AS i,
         payload FROM f WHERE json_type(payload, '$.assets') = 'ARRAY'
), a AS (
  SELECT json_extract(payload, '$.assets[' || i || ']') AS asset, *,
         json_extract_string(asset, '$.asset_id') AS asset_id FROM e
  WHERE json_extract_string(asset, '$.asset_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY load_timestamp DESC, file_name DESC, i DESC) = 1
), n AS (
  SELECT CASE WHEN json_type(asset, '$.owner_team.name') = 'VARCHAR'
              THEN json_extract_string(asset, '$.owner_team.name') END AS team,
         json_extract(asset, '$.asset_public')::VARCHAR = 'true' AS public,
         [CASE WHEN json_type(asset, m) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN round(json_extract(asset, m)::DOUBLE) ELSE 0 END
          FOR m IN ['$.finding_count_critical', '$.finding_count_high', '$.finding_count_medium',
                    '$.finding_count_low', '$.finding_count_informational']] AS c FROM a
)
SELECT team, count(*) AS assets, count(*) FILTER (public) AS public_assets,
       sum(c[1])::DECIMAL(38, 0), sum(c[2])::DECIMAL(38, 0), sum(c[3])::DECIMAL(38, 0),
       sum(c[4])::DECIMAL(38, 0), sum(c[5])::DECIMAL(38, 0)
FROM n GROUP BY 1
