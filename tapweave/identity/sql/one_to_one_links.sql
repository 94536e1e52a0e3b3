-- Greedy matching: walk through all of a number's candidates in order, taking each whose two
-- tickets are still free.
WITH RECURSIVE pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), evidence AS (
    SELECT s.hash_ticket_uid, s.crd_no AS ticket_num, s.gd_id AS ticket_type_id,
        p.ticket_type AS public_ticket_type_nm, count(DISTINCT s.day) AS shared_days
    FROM subway_passages s
    JOIN pairings m ON m.gd_id = s.gd_id
    JOIN surface_passes p ON p.ticket_code = s.crd_no AND p.ticket_type = m.ticket_type
    WHERE year(s.day) = 2025 AND p.day = s.day AND s.hash_ticket_uid IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT *, [ticket_type_id || ':' || hash_ticket_uid, 'name:' || public_ticket_type_nm] AS ends,
        row_number() OVER (
            PARTITION BY ticket_num
            ORDER BY shared_days DESC, ticket_type_id, hash_ticket_uid, public_ticket_type_nm
        ) AS turn
    FROM evidence
), walk AS (
    SELECT ticket_num, turn, true AS accepted, ends AS taken FROM candidates WHERE turn = 1
    UNION ALL
    SELECT c.ticket_num, c.turn, NOT list_has_any(w.taken, c.ends),
        CASE WHEN list_has_any(w.taken, c.ends) THEN w.taken ELSE w.taken || c.ends END
    FROM walk w JOIN candidates c ON c.ticket_num = w.ticket_num AND c.turn = w.turn + 1
)
SELECT hash_ticket_uid, ticket_num, ticket_type_id, public_ticket_type_nm, shared_days
FROM candidates JOIN walk USING (ticket_num, turn)
WHERE accepted
