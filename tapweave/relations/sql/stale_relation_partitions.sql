-- The feed rows of each partition's window that arrived after it was written.
WITH feeds AS (
    SELECT 'subway' AS feed, crd_no AS ticket_num, psg_date AS moment, load_dttm, day
    FROM subway_passages
    UNION ALL
    SELECT 'surface', ticket_code, pass_datetime, load_dttm, day FROM surface_passes
), partitions AS (
    SELECT day, min(period_from_dt) AS first_day, max(period_to_dt) AS last_day,
        max(process_dttm) AS written_at
    FROM ticket_relations
    GROUP BY day
), stored AS (
    SELECT DISTINCT day, ticket_num FROM ticket_relations
)
SELECT p.day, p.written_at, count(*) FILTER (feed = 'subway') AS subway_missed,
    count(*) FILTER (feed = 'surface') AS surface_missed,
    count(DISTINCT s.ticket_num) AS tickets_affected, count(feed) > 0 AS stale
FROM partitions p
LEFT JOIN feeds f ON f.day BETWEEN p.first_day AND p.last_day AND f.load_dttm > p.written_at
LEFT JOIN stored s ON s.day = p.day AND s.ticket_num = f.ticket_num
GROUP BY p.day, p.written_at
