-- Every valid sold period paired with each of its number's rides inside it.
WITH records AS (
    SELECT record_no,
        CASE WHEN regexp_full_match(ticket_num, '[0-9]{1,18}')
            THEN TRY_CAST(ticket_num AS BIGINT) END AS number,
        CASE WHEN regexp_full_match(period_from_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(period_from_dt AS DATE) END AS first_day,
        CASE WHEN regexp_full_match(period_to_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(period_to_dt AS DATE) END AS last_day
    FROM period_extract
), rides AS (
    SELECT 'subway' AS feed, crd_no AS number, psg_date AS moment FROM subway_passages
    UNION
    SELECT 'surface', ticket_code, pass_datetime FROM surface_passes
)
SELECT p.record_no, p.number AS ticket_num,
    p.first_day AS period_from_dt, p.last_day AS period_to_dt,
    count(*) FILTER (feed = 'subway') AS subway_rides,
    count(*) FILTER (feed = 'surface') AS surface_rides,
    count(DISTINCT moment::DATE) AS days_used,
    count(*) FILTER (feed = 'subway') / nullif(count(feed), 0) AS subway_share
FROM records p
LEFT JOIN rides r ON r.number = p.number AND r.moment::DATE BETWEEN p.first_day AND p.last_day
WHERE p.number IS NOT NULL AND p.first_day BETWEEN DATE '0001-01-01' AND p.last_day
GROUP BY ALL
