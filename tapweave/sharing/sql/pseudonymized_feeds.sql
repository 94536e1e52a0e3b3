-- Both feeds with a salted hash in place of the number.
SELECT 'subway' AS feed, sha256('demo-salt:' || crd_no) AS card_key, gd_id AS ticket_type_id,
    NULL::VARCHAR AS ticket_type, psg_date AS moment, day
FROM subway_passages
UNION ALL
SELECT 'surface', sha256('demo-salt:' || ticket_code), NULL, ticket_type, pass_datetime, day
FROM surface_passes
