-- Per provider review metrics over all card activity.
SELECT providerid,
       count(DISTINCT coalesce(merchantname, acceptor)) AS distinct_acceptors,
       count(*) FILTER (WHERE authstatus = 'Declined' AND txnid IS NOT NULL) AS declines,
       count(*) - count(*) FILTER (WHERE authstatus = 'Declined' AND txnid IS NULL) AS declines_as_written,
       CAST(coalesce(sum(pymtamt) FILTER (WHERE authstatus = 'Settled'), 0) AS DECIMAL(38, 2)) AS settled_amount,
       max(yearmonth) AS last_report_month
FROM vcc_activity GROUP BY providerid
