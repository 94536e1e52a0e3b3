-- The volume and faults of each feed on each day of the year.
WITH calendar AS (
    SELECT unnest(['subway', 'surface']) AS feed, DATE '2025-01-01' + n::INTEGER AS day
    FROM range(-21, 365) days (n)
), counts AS (
    SELECT 'subway' AS feed, day, count(*) AS row_cnt, count(*) - count(DISTINCT s) AS copied_rows,
        count(*) FILTER (crd_no IS NULL OR gd_id IS NULL) AS null_key_rows,
        count(*) FILTER (load_dttm > psg_date + INTERVAL 24 HOUR) AS late_rows
    FROM subway_passages s
    GROUP BY day
    UNION ALL
    SELECT 'surface', day, count(*), count(*) - count(DISTINCT p),
        count(*) FILTER (ticket_code IS NULL OR ticket_type IS NULL),
        count(*) FILTER (load_dttm > pass_datetime + INTERVAL 24 HOUR)
    FROM surface_passes p
    GROUP BY day
), days AS (
    SELECT feed, day, coalesce(row_cnt, 0) AS row_cnt, coalesce(copied_rows, 0) AS copied_rows,
        coalesce(null_key_rows, 0) AS null_key_rows, coalesce(late_rows, 0) AS late_rows
    FROM calendar LEFT JOIN counts USING (feed, day)
), compared AS (
    SELECT *, (
        SELECT median(e.row_cnt)::BIGINT FROM days e
        WHERE e.feed = d.feed AND d.day - e.day IN (7, 14, 21)
    ) AS usual_cnt
    FROM days d
    WHERE year(day) = 2025
)
SELECT *, CASE WHEN row_cnt = 0 THEN 'missing' WHEN 2 * row_cnt < usual_cnt THEN 'low'
    WHEN 2 * row_cnt > 3 * usual_cnt THEN 'high' ELSE 'ok' END AS status
FROM compared
