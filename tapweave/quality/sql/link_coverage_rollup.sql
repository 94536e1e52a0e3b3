-- The share of subway tickets with a matching pass in the same month, as a cube.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), passages AS (
    SELECT crd_no, gd_id, date_trunc('month', day)::DATE AS month_start, EXISTS (
        SELECT 1
        FROM surface_passes p JOIN pairings m USING (ticket_type) JOIN ticket_goods g USING (gd_id)
        WHERE g.day = DATE '9999-12-31' AND m.gd_id = s.gd_id AND p.ticket_code = s.crd_no
            AND date_trunc('month', p.day) = date_trunc('month', s.day)
    ) AS linked
    FROM subway_passages s
    WHERE crd_no IS NOT NULL AND gd_id IS NOT NULL AND day IS NOT NULL
)
SELECT ['month_type', 'month', 'type', 'total'][grouping(month_start, gd_id) + 1] AS grain,
    month_start, gd_id AS ticket_type_id, count(DISTINCT (crd_no, gd_id)) AS tickets,
    count(DISTINCT (crd_no, gd_id)) FILTER (linked) AS linked_tickets,
    linked_tickets / tickets AS linked_share
FROM passages
GROUP BY CUBE (month_start, gd_id)
HAVING count(*) > 0
