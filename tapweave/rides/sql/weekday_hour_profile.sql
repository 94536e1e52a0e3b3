-- Each feed's rides by ISO weekday and hour.
WITH feeds AS (
    SELECT 'subway' AS feed, crd_no AS ticket_num, psg_date AS moment, load_dttm, day
    FROM subway_passages
    UNION ALL
    SELECT 'surface', ticket_code, pass_datetime, load_dttm, day FROM surface_passes
), rides AS (
    SELECT DISTINCT feed, ticket_num, moment FROM feeds
    WHERE ticket_num IS NOT NULL AND moment IS NOT NULL
)
SELECT feed, isodow(moment)::INTEGER AS week_day, hour(moment)::INTEGER AS hour_of_day,
    count(*) AS rides, count(DISTINCT ticket_num) AS cards,
    count(*) / sum(count(*)) OVER (PARTITION BY feed) AS ride_share
FROM rides
GROUP BY feed, week_day, hour_of_day
