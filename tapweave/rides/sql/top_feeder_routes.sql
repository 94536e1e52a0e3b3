-- The three routes that most often come last before an entry at each station.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), fed AS (
    SELECT s.station_id, p.route_no
    FROM subway_passages s
    JOIN pairings m ON m.gd_id = s.gd_id
    JOIN surface_passes p ON p.ticket_code = s.crd_no AND p.ticket_type = m.ticket_type
    WHERE s.psg_date BETWEEN p.pass_datetime AND p.pass_datetime + INTERVAL 90 MINUTE
        AND s.station_id IS NOT NULL AND p.route_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.crd_no, s.gd_id, s.psg_date, s.station_id
        ORDER BY p.pass_datetime DESC, p.route_no
    ) = 1
), flows AS (
    SELECT station_id, route_no, count(*) AS transfers FROM fed GROUP BY ALL
)
SELECT station_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY transfers DESC, route_no))::INTEGER
        AS route_rank,
    route_no, transfers, transfers / sum(transfers) OVER (PARTITION BY station_id) AS transfer_share
FROM flows
QUALIFY route_rank <= 3
