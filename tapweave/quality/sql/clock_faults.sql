-- Rows stamped after their own arrival, or more than 90 days before their service day.
WITH feeds AS (
    SELECT 'subway' AS feed, 'station:' || station_id AS stop, psg_date AS moment, load_dttm, day
    FROM subway_passages
    UNION ALL
    SELECT 'surface', 'route:' || route_no, pass_datetime, load_dttm, day FROM surface_passes
), judged AS (
    SELECT feed, stop, day, count(*) OVER (PARTITION BY feed, stop) AS stop_rows,
        CASE WHEN moment > load_dttm THEN 'ahead' WHEN day - moment::DATE > 90 THEN 'reset' END
            AS fault
    FROM feeds
)
SELECT feed, stop, fault, count(*) AS faulty_rows, min(day) AS first_day, max(day) AS last_day,
    count(*) / max(stop_rows) AS row_share
FROM judged
WHERE fault IS NOT NULL
GROUP BY ALL
