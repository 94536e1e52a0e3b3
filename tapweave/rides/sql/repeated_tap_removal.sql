-- From each number's first tap at a station, hop to the next tap at least a minute later.
WITH RECURSIVE taps AS (
    SELECT DISTINCT crd_no AS ticket_num, station_id, psg_date FROM subway_passages
    WHERE crd_no IS NOT NULL AND station_id IS NOT NULL AND psg_date IS NOT NULL
), hops AS MATERIALIZED (
    SELECT t.*, n.psg_date AS next_kept
    FROM taps t
    ASOF LEFT JOIN taps n ON n.ticket_num = t.ticket_num AND n.station_id = t.station_id
        AND t.psg_date + INTERVAL 60 SECOND <= n.psg_date
), kept AS (
    SELECT ticket_num, station_id, min(psg_date) AS psg_date FROM taps GROUP BY ALL
    UNION ALL
    SELECT ticket_num, station_id, next_kept
    FROM kept JOIN hops USING (ticket_num, station_id, psg_date)
    WHERE next_kept IS NOT NULL
)
SELECT k.ticket_num, k.station_id, k.psg_date, count(*) - 1 AS dropped_taps
FROM kept k
JOIN taps t ON t.ticket_num = k.ticket_num AND t.station_id = k.station_id
    AND t.psg_date >= k.psg_date AND t.psg_date < k.psg_date + INTERVAL 60 SECOND
GROUP BY ALL
