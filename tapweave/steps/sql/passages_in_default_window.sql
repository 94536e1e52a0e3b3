-- The passages from 365 days to 1 day before the run date.
SELECT * FROM subway_passages WHERE day BETWEEN DATE '2026-01-01' - 365 AND DATE '2026-01-01' - 1
