-- Every ride with the rides of the next sixty minutes at its place, then one row per place and day.
WITH rides AS (
    SELECT * FROM (
        SELECT 'subway' AS feed, station_id::VARCHAR AS place, day, crd_no AS number, psg_date AS moment
        FROM subway_passages
        UNION
        SELECT 'surface', route_no, day, ticket_code, pass_datetime FROM surface_passes
    )
    WHERE COLUMNS(*) IS NOT NULL
), described AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY feed, place, day ORDER BY epoch_us(moment)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
        ) AS in_span,
        count(DISTINCT feed) OVER (PARTITION BY number, day) = 2 AS on_both
    FROM rides
)
SELECT feed, place, day, count(*) AS rides, count(DISTINCT number) AS cards,
    count(DISTINCT number) FILTER (on_both) AS both_network_cards,
    max(in_span) AS peak_rides, first(moment ORDER BY in_span DESC, moment) AS peak_start
FROM described
GROUP BY ALL
