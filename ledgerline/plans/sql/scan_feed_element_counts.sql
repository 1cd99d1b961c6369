-- Feed, array state and element count per landed export row.
WITH r AS (
  SELECT file_name, load_timestamp, payload,
         CASE
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'asset-data-full-') THEN 'raw_asset'
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'assetGroups-finding-data-full-') THEN 'raw_asset_group'
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'assets-finding-data-full-') THEN 'raw_asset_finding'
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'findings-finding-data-full-') THEN 'raw_finding'
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'instances-resolved-') THEN 'raw_finding_instance'
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'justifications-') THEN 'raw_justification'
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'externalIssues-') THEN 'raw_external_issue'
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'compliance-findings-') THEN 'raw_compliance_finding'
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'compliance-instances-') THEN 'raw_compliance_instance'
           WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'teams-') THEN 'raw_team'
         END AS entity
  FROM scan_export
), m AS (
  SELECT *, CASE entity
      WHEN 'raw_asset' THEN json_extract(payload, '$."assets"')
      WHEN 'raw_asset_group' THEN json_extract(payload, '$."assetGroups"')
      WHEN 'raw_asset_finding' THEN json_extract(payload, '$."assets"')
      WHEN 'raw_finding' THEN json_extract(payload, '$."findings"')
      WHEN 'raw_finding_instance' THEN json_extract(payload, '$."instances-resolved"')
      WHEN 'raw_justification' THEN json_extract(payload, '$."justifications"')
      WHEN 'raw_external_issue' THEN json_extract(payload, '$."externalIssues"')
      WHEN 'raw_compliance_finding' THEN json_extract(payload, '$."compliance-findings"')
      WHEN 'raw_compliance_instance' THEN json_extract(payload, '$."compliance-instances"')
      WHEN 'raw_team' THEN json_extract(payload, '$."teams"') END AS arr
  FROM r
)
SELECT file_name, load_timestamp, entity,
       CASE WHEN arr IS NULL THEN 'missing' WHEN json_type(arr) = 'NULL' THEN 'null'
            WHEN json_type(arr) = 'ARRAY' AND json_array_length(arr) = 0 THEN 'empty'
            ELSE 'present' END AS array_state,
       CAST(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS INTEGER) AS elements,
       CAST(octet_length(encode(payload)) AS BIGINT) AS payload_bytes
FROM m
