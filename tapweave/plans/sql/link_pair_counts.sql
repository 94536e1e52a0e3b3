-- The matching pairs of distinct passage and pass rows, listed and counted.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), passages AS (
    SELECT *, row_number() OVER () AS row_no
    FROM (SELECT DISTINCT * FROM subway_passages WHERE year(day) = 2025)
), passes AS (
    SELECT *, row_number() OVER () AS row_no
    FROM (SELECT DISTINCT * FROM surface_passes WHERE year(day) = 2025)
)
SELECT s.crd_no AS ticket_num, s.gd_id AS ticket_type_id, p.ticket_type AS public_ticket_type_nm,
    count(DISTINCT s.row_no) AS passages, count(DISTINCT p.row_no) AS passes, count(*) AS pairs,
    count(*) FILTER (s.day = p.day) AS same_day_pairs
FROM passages s
JOIN pairings m ON m.gd_id = s.gd_id
JOIN passes p ON p.ticket_code = s.crd_no AND p.ticket_type = m.ticket_type
GROUP BY ALL
