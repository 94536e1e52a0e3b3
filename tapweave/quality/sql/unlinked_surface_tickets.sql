-- Surface tickets without a link, each with the first reason that applies.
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
    SELECT ticket_code, ticket_type, count(DISTINCT pass_id) AS passes FROM passes GROUP BY ALL
), explained AS (
    SELECT ticket_code, ticket_type, CASE
        WHEN ticket_code IS NULL OR ticket_type IS NULL THEN 'null_key'
        WHEN NOT EXISTS (
            SELECT 1 FROM pairings m WHERE m.ticket_type = t.ticket_type AND gd_id IS NOT NULL
        ) THEN 'unknown_type'
        WHEN NOT EXISTS (
            SELECT 1 FROM pairings m JOIN goods USING (gd_id) WHERE m.ticket_type = t.ticket_type
        ) THEN 'no_goods'
        WHEN NOT EXISTS (SELECT 1 FROM passages WHERE crd_no = ticket_code) THEN 'no_subway_passage'
        WHEN NOT EXISTS (
            SELECT 1 FROM passages JOIN pairings m USING (gd_id) JOIN goods USING (gd_id)
            WHERE crd_no = ticket_code AND m.ticket_type = t.ticket_type
        ) THEN 'type_mismatch'
    END AS reason, passes
    FROM tickets t
)
SELECT * FROM explained WHERE reason IS NOT NULL
