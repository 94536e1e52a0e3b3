-- The first two records of the extract.
SELECT * FROM period_extract ORDER BY record_no LIMIT 2
