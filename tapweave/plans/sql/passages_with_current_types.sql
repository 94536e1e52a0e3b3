-- Passages with the current names of their type.
SELECT DISTINCT s.psg_id, s.crd_no AS ticket_num, s.gd_id AS ticket_type_id, s.psg_date,
    g.name AS subway_ticket_type_nm, m.public_ticket_type_nm
FROM subway_passages s
JOIN ticket_goods g ON g.gd_id = s.gd_id AND g.day = DATE '9999-12-31'
JOIN ticket_type_map m ON m.subway_ticket_type_id = s.gd_id AND m.day = DATE '9999-12-31'
