-- The named passage rows whose number and surface name occur together on some pass.
WITH names AS (
    SELECT DISTINCT gd_id, name FROM ticket_goods WHERE day = DATE '9999-12-31'
), pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
)
SELECT psg_id, crd_no AS ticket_num, gd_id AS ticket_type_id, name AS subway_ticket_type_nm,
    ticket_type AS public_ticket_type_nm
FROM subway_passages JOIN names USING (gd_id) JOIN pairings m USING (gd_id)
WHERE EXISTS (
    SELECT 1 FROM surface_passes p WHERE p.ticket_code = crd_no AND p.ticket_type = m.ticket_type
)
