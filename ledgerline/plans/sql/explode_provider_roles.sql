-- One row per claim and role whose provider key exists, with billing identifiers.
WITH c AS (
  SELECT f.*, coalesce(b.providernpi, '-1') AS npi,
         nullif(regexp_replace(b.pmtaxid, '[^0-9]', '', 'g'), '') AS tin
  FROM fact_claim f LEFT JOIN dim_provider b ON f.dimproviderkey = b.dimproviderkey
  WHERE f.factclaimid IS NOT NULL
), r AS (
  SELECT factclaimid, 1 AS npi_role_id, dimproviderkey AS k, npi, tin FROM c
  UNION ALL SELECT factclaimid, 2, dimservicelocationkey, npi, tin FROM c
  UNION ALL SELECT factclaimid, 3, dimrenderingproviderkey, npi, tin FROM c
  UNION ALL SELECT factclaimid, 4, dimattendingproviderkey, npi, tin FROM c
  UNION ALL SELECT factclaimid, 5, dimreferringproviderkey, npi, tin FROM c
)
SELECT factclaimid, CAST(npi_role_id AS INTEGER) AS npi_role_id, k AS role_provider_key, npi, tin
FROM r WHERE k IN (SELECT dimproviderkey FROM dim_provider)
