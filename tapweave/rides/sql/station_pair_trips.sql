-- Each entry leads to the number's next entry of the service day, and the last one to the first.
WITH entries AS (
    SELECT DISTINCT crd_no, day, psg_date, station_id
    FROM subway_passages
    WHERE crd_no IS NOT NULL AND day IS NOT NULL AND psg_date IS NOT NULL AND station_id IS NOT NULL
), trips AS (
    SELECT crd_no, station_id AS origin_id,
        lead(station_id) OVER in_order AS next_station,
        lead(psg_date) OVER in_order <= psg_date + INTERVAL 3 MINUTES AS too_fast,
        coalesce(next_station, first_value(station_id) OVER in_order) AS destination_id
    FROM entries
    WINDOW in_order AS (PARTITION BY crd_no, day ORDER BY psg_date, station_id)
), judged AS (
    SELECT *, bool_or(too_fast) OVER (PARTITION BY crd_no) IS TRUE AS shared
    FROM trips
    WHERE origin_id <> destination_id
)
SELECT origin_id, destination_id,
    count(*) FILTER (NOT shared AND next_station IS NOT NULL) AS chained_trips,
    count(*) FILTER (NOT shared AND next_station IS NULL) AS closing_trips,
    count(*) FILTER (shared) AS shared_trips
FROM judged
GROUP BY ALL
