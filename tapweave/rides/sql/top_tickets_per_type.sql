-- The ten most used tickets of each type that ride both networks.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), tickets AS (
    SELECT DISTINCT crd_no, gd_id FROM subway_passages
    WHERE crd_no IS NOT NULL AND gd_id IS NOT NULL
), rides AS (
    SELECT crd_no AS ticket_num, gd_id AS ticket_type_id, 'subway' AS feed, psg_date AS moment
    FROM tickets JOIN subway_passages USING (crd_no, gd_id)
    WHERE psg_date IS NOT NULL
    UNION
    SELECT crd_no, gd_id, 'surface', pass_datetime
    FROM tickets
    JOIN pairings m USING (gd_id)
    JOIN surface_passes p ON p.ticket_code = crd_no AND p.ticket_type = m.ticket_type
    WHERE pass_datetime IS NOT NULL
), counts AS (
    SELECT ticket_num, ticket_type_id, count(*) FILTER (feed = 'subway') AS subway_rides,
        count(*) FILTER (feed = 'surface') AS surface_rides, count(*) AS rides
    FROM rides
    GROUP BY ALL
)
SELECT ticket_type_id,
    (row_number() OVER (PARTITION BY ticket_type_id ORDER BY rides DESC, ticket_num))::INTEGER
        AS ticket_rank,
    ticket_num, subway_rides, surface_rides, rides
FROM counts
WHERE subway_rides > 0 AND surface_rides > 0
QUALIFY ticket_rank <= 10
