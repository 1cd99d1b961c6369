-- Provider records chained by shared tax ids and NPIs, with all claims billed under them.
WITH RECURSIVE p AS (
  SELECT dimproviderkey AS k, nullif(regexp_replace(pmtaxid, '[^0-9]', '', 'g'), '') AS tin,
         nullif(trim(providernpi), '') AS npi FROM dim_provider
), n AS (
  SELECT k, 'tin ' || tin AS number FROM p WHERE tin IS NOT NULL
  UNION SELECT k, 'npi ' || npi FROM p WHERE npi IS NOT NULL
), e AS (
  SELECT k AS a, min(k) OVER (PARTITION BY number) AS b FROM n
), l AS (
  SELECT a, b FROM e WHERE a <> b UNION SELECT b, a FROM e WHERE a <> b
), c AS (
  SELECT k, k AS root FROM p WHERE k IN (SELECT b FROM e) OR k NOT IN (SELECT a FROM l)
  UNION SELECT l.b, c.root FROM c JOIN l ON c.k = l.a
), i AS (
  SELECT k, min(root) AS identity_key FROM c GROUP BY 1
), f AS (
  SELECT dimproviderkey AS k, count(*) AS claims, sum(billedamount) AS billed
  FROM fact_claim WHERE factclaimid IS NOT NULL GROUP BY 1
), t AS (
  SELECT identity_key, count(*) AS providers, coalesce(sum(claims), 0)::BIGINT AS claims,
         coalesce(sum(billed), 0)::DECIMAL(38, 2) AS billed_amount
  FROM i LEFT JOIN f USING (k) GROUP BY 1
)
SELECT k AS dimproviderkey, identity_key, providers, claims, billed_amount
FROM i JOIN t USING (identity_key)
