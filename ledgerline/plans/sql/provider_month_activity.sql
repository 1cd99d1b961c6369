-- Monthly control totals per provider.
SELECT providerid, yearmonth, count(*) AS txns,
       count(*) FILTER (WHERE authstatus = 'Settled') AS settled,
       count(*) FILTER (WHERE authstatus = 'Declined') AS declined,
       count(*) FILTER (WHERE authstatus IS NULL OR authstatus NOT IN ('Settled', 'Declined')) AS other_status,
       CAST(coalesce(sum(pymtamt) FILTER (WHERE authstatus = 'Settled'), 0) AS DECIMAL(38, 2)) AS settled_amount,
       CAST(coalesce(sum(pymtamt), 0) AS DECIMAL(38, 2)) AS net_amount
FROM vcc_activity GROUP BY providerid, yearmonth
