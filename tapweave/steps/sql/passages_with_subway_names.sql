-- Every passage row with each current subway name of its type.
WITH names AS (
    SELECT DISTINCT gd_id, name FROM ticket_goods WHERE day = DATE '9999-12-31'
)
SELECT psg_id, crd_no AS ticket_num, gd_id AS ticket_type_id, name AS subway_ticket_type_nm
FROM subway_passages JOIN names USING (gd_id)
