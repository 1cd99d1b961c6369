-- Enrollment elements per reviewed provider, sorted by date, product, status (NULLs first).
WITH s AS (
  SELECT DISTINCT providerid, productlineid, productname, status, enabled, lastmodified
  FROM provider_product_status
), j AS (
  SELECT p.providerid, s.status, s.productname AS product, CAST(s.lastmodified AS DATE) AS lastmodified
  FROM (SELECT DISTINCT providerid FROM vcc_activity) p LEFT JOIN s ON s.providerid = p.providerid
)
SELECT providerid,
       list({'status': status, 'product': product, 'lastmodified': lastmodified}
            ORDER BY lastmodified ASC NULLS FIRST, product ASC NULLS FIRST, status ASC NULLS FIRST) AS enrollment
FROM j GROUP BY providerid
