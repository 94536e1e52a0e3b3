-- Tickets active and linked in the 30 days up to each day of the year.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), calendar AS (
    SELECT DATE '2025-01-01' + n::INTEGER AS window_end FROM range(365) days (n)
), active AS (
    SELECT DISTINCT window_end, crd_no, gd_id
    FROM calendar JOIN subway_passages ON day BETWEEN window_end - 29 AND window_end
    WHERE crd_no IS NOT NULL AND gd_id IS NOT NULL
), on_surface AS (
    SELECT DISTINCT window_end, ticket_code AS crd_no, gd_id, true AS seen
    FROM calendar
    JOIN surface_passes ON day BETWEEN window_end - 29 AND window_end
    JOIN pairings USING (ticket_type)
)
SELECT window_end, count(crd_no) AS active_tickets, count(seen) AS linked_tickets
FROM calendar
LEFT JOIN active USING (window_end)
LEFT JOIN on_surface USING (window_end, crd_no, gd_id)
GROUP BY window_end
