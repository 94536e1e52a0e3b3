-- Numbers with a tap that follows one at another station within three minutes.
WITH taps AS (
    SELECT DISTINCT crd_no AS ticket_num, station_id, psg_date FROM subway_passages
    WHERE crd_no IS NOT NULL AND station_id IS NOT NULL AND psg_date IS NOT NULL
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM taps o
        WHERE o.ticket_num = t.ticket_num AND o.station_id <> t.station_id
            AND o.psg_date BETWEEN t.psg_date - INTERVAL 180 SECOND AND t.psg_date
    ) AS suspect
    FROM taps t
)
SELECT ticket_num, count(*) AS taps, count(*) FILTER (suspect) AS suspect_taps,
    count(DISTINCT psg_date::DATE) FILTER (suspect) AS suspect_days,
    min(psg_date) FILTER (suspect) AS first_suspect_at
FROM judged
GROUP BY ticket_num
HAVING bool_or(suspect)
