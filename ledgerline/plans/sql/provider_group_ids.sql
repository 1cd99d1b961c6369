-- Alert grouping key: provider id and latest report month.
SELECT providerid, CAST(providerid AS VARCHAR) || '_' || max(yearmonth) AS group_id
FROM vcc_activity GROUP BY providerid
