-- First and last date of use of every number in either feed.
WITH feeds AS (
    SELECT 'subway' AS feed, crd_no AS ticket_num, psg_date AS moment, load_dttm, day
    FROM subway_passages
    UNION ALL
    SELECT 'surface', ticket_code, pass_datetime, load_dttm, day FROM surface_passes
)
SELECT ticket_num, CASE WHEN count(DISTINCT feed) = 2 THEN 'both' ELSE min(feed) END AS seen_in,
    min(moment)::DATE AS min_dt, max(moment)::DATE AS max_dt,
    (count(DISTINCT moment) FILTER (feed = 'subway'))::INTEGER AS subway_cnt,
    (count(DISTINCT moment) FILTER (feed = 'surface'))::INTEGER AS surface_cnt
FROM feeds
WHERE year(day) = 2025 AND ticket_num IS NOT NULL
GROUP BY ticket_num
