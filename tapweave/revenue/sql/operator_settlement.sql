-- Every booking split by the rides inside its period, then added up by month.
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
), used AS (
    SELECT record_no, count(feed) AS rides, count(*) FILTER (feed = 'subway') AS subway_rides
    FROM records p
    LEFT JOIN rides r ON r.number = p.number AND r.moment::DATE BETWEEN p.first_day AND p.last_day
    WHERE p.number IS NOT NULL AND p.first_day BETWEEN DATE '0001-01-01' AND p.last_day
    GROUP BY ALL
), split AS (
    SELECT paid_dt, rides, coalesce(amount, 0) AS cents,
        if(rides > 0, cents * subway_rides // rides, 0) AS to_subway
    FROM period_payments LEFT JOIN used USING (record_no)
)
SELECT date_trunc('month', paid_dt)::DATE AS month, count(*) AS bookings,
    sum(cents)::BIGINT AS amount, sum(to_subway)::BIGINT AS subway_amount,
    sum(if(rides > 0, cents - to_subway, 0))::BIGINT AS surface_amount,
    sum(if(rides = 0, cents, 0))::BIGINT AS unused_amount,
    sum(if(rides IS NULL, cents, 0))::BIGINT AS unmatched_amount
FROM split
GROUP BY ALL
