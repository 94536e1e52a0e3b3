-- Unmapped pairs of a type and a name that many numbers use on the same day.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), shared AS (
    SELECT gd_id, ticket_type, count(DISTINCT crd_no) AS shared_cards
    FROM subway_passages s JOIN surface_passes p ON p.ticket_code = s.crd_no AND p.day = s.day
    WHERE gd_id IS NOT NULL
    GROUP BY ALL
), names AS (
    SELECT ticket_type, count(DISTINCT ticket_code) AS type_cards
    FROM surface_passes
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT gd_id AS ticket_type_id, ticket_type, shared_cards, type_cards,
    shared_cards / type_cards AS confidence
FROM shared JOIN names USING (ticket_type) ANTI JOIN pairings USING (gd_id, ticket_type)
WHERE shared_cards >= 2 AND 2 * shared_cards >= type_cards
