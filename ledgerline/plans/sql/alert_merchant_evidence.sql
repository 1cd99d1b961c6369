-- Card activity per alert and merchant, in total and in the provider's latest report month.
WITH p AS (SELECT providerid, max(yearmonth) AS last FROM vcc_activity GROUP BY 1
           HAVING max(yearmonth) IS NOT NULL)
SELECT 'EXT-PMT-0002_' || providerid || '_' || last AS id, providerid,
       coalesce(merchantname, acceptor) AS merchant, count(*) AS txns,
       count(*) FILTER (authstatus = 'Declined' AND txnid IS NOT NULL) AS declines,
       coalesce(sum(pymtamt) FILTER (authstatus = 'Settled'), 0)::DECIMAL(38, 2) AS settled_amount,
       coalesce(sum(pymtamt) FILTER (authstatus = 'Settled' AND yearmonth = last), 0)
         ::DECIMAL(38, 2) AS last_month_amount
FROM vcc_activity JOIN p USING (providerid)
GROUP BY providerid, last, merchant
