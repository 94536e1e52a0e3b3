-- Every passage with the constant columns of a run.
SELECT psg_id, DATE '2025-01-01' AS period_from_dt, DATE '2025-12-31' AS period_to_dt,
    NULL::DATE AS expire_dt, 1 AS probability, 'TEST' AS source, '2025-12-31' AS day
FROM subway_passages
