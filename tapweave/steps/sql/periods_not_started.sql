-- The periods whose start is exactly the far-future date's text.
SELECT * FROM period_extract WHERE period_from_dt = '9999-12-31'
