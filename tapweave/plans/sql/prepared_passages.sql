-- The distinct, renamed passages of a window.
SELECT DISTINCT * RENAME (crd_serial AS ticket_uid, crd_no AS ticket_num, gd_id AS ticket_type_id)
FROM subway_passages
WHERE day BETWEEN DATE '2025-02-01' AND DATE '2026-01-14'
