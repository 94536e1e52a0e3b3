-- Subway tickets without a link, each with the first reason that applies.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), goods AS (
    SELECT gd_id FROM ticket_goods WHERE day = DATE '9999-12-31'
), passages AS (
    SELECT * FROM subway_passages WHERE year(day) = 2025
), passes AS (
    SELECT * FROM surface_passes WHERE year(day) = 2025
), tickets AS (
    SELECT hash_ticket_uid, crd_no AS ticket_num, gd_id AS ticket_type_id,
        count(DISTINCT psg_id) AS passages
    FROM passages
    GROUP BY ALL
), explained AS (
    SELECT hash_ticket_uid, ticket_num, ticket_type_id, CASE
        WHEN ticket_num IS NULL OR ticket_type_id IS NULL THEN 'null_key'
        WHEN NOT EXISTS (SELECT 1 FROM goods WHERE gd_id = ticket_type_id) THEN 'no_goods'
        WHEN NOT EXISTS (
            SELECT 1 FROM pairings WHERE gd_id = ticket_type_id AND ticket_type IS NOT NULL
        ) THEN 'no_map'
        WHEN NOT EXISTS (SELECT 1 FROM passes WHERE ticket_code = ticket_num) THEN 'no_surface_pass'
        WHEN NOT EXISTS (
            SELECT 1 FROM passes JOIN pairings USING (ticket_type)
            WHERE ticket_code = ticket_num AND gd_id = ticket_type_id
        ) THEN 'type_mismatch'
    END AS reason, passages
    FROM tickets
)
SELECT * FROM explained WHERE reason IS NOT NULL
