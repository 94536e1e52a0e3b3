-- The subway feed with its ticket columns renamed.
SELECT * RENAME (crd_serial AS ticket_uid, crd_no AS ticket_num, gd_id AS ticket_type_id)
FROM subway_passages
