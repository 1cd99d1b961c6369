-- Tax ids reduced to ASCII digits; NULL when none remain.
SELECT dimproviderkey, pmtaxid, nullif(regexp_replace(pmtaxid, '[^0-9]', '', 'g'), '') AS clean_tin
FROM dim_provider
