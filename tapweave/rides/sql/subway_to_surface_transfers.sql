-- Each boarding with the latest matching subway entry of the 90 minutes before it.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
)
SELECT p.ticket_code, p.ticket_type, p.pass_datetime, s.psg_date, s.station_id
FROM subway_passages s
JOIN pairings m ON m.gd_id = s.gd_id
JOIN surface_passes p ON p.ticket_code = s.crd_no AND p.ticket_type = m.ticket_type
WHERE p.pass_datetime BETWEEN s.psg_date AND s.psg_date + INTERVAL 90 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY p.ticket_code, p.ticket_type, p.pass_datetime
    ORDER BY s.psg_date DESC, s.station_id NULLS LAST
) = 1
