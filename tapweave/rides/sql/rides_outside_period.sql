-- Dates of use that none of a number's sold periods covers.
WITH feeds AS (
    SELECT 'subway' AS feed, crd_no AS ticket_num, psg_date AS moment, load_dttm, day
    FROM subway_passages
    UNION ALL
    SELECT 'surface', ticket_code, pass_datetime, load_dttm, day FROM surface_passes
), rides AS (
    SELECT DISTINCT feed, ticket_num, moment FROM feeds
    WHERE ticket_num IS NOT NULL AND moment IS NOT NULL
), parsed AS (
    SELECT record_no,
        CASE WHEN regexp_full_match(ticket_num, '[0-9]{1,18}')
            THEN ticket_num::BIGINT END AS number,
        CASE WHEN regexp_full_match(period_from_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND period_from_dt NOT LIKE '0000%'
            THEN try_cast(period_from_dt AS DATE) END AS first_dt,
        CASE WHEN regexp_full_match(period_to_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND period_to_dt NOT LIKE '0000%' THEN try_cast(period_to_dt AS DATE) END AS last_dt
    FROM period_extract
), ride_dates AS (
    SELECT ticket_num, moment::DATE AS ride_dt, count(*) AS rides FROM rides GROUP BY ALL
)
SELECT ticket_num, ride_dt, rides, max(last_dt) FILTER (last_dt < ride_dt) AS last_period_end
FROM ride_dates JOIN parsed ON number = ticket_num AND first_dt <= last_dt
GROUP BY ticket_num, ride_dt, rides
HAVING NOT bool_or(ride_dt BETWEEN first_dt AND last_dt)
