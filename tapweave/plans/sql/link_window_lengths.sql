-- The links of windows of several lengths that all end on the last day of 2025.
WITH lengths AS (
    SELECT unnest([7, 30, 90, 180, 365]) AS window_days, DATE '2025-12-31' AS last_day
), subway AS (
    SELECT DISTINCT window_days, hash_ticket_uid, crd_no, gd_id
    FROM lengths JOIN subway_passages ON day BETWEEN last_day - window_days + 1 AND last_day
), surface AS (
    SELECT DISTINCT window_days, ticket_code, ticket_type
    FROM lengths JOIN surface_passes ON day BETWEEN last_day - window_days + 1 AND last_day
), found AS (
    SELECT DISTINCT s.*, g.name, p.ticket_type
    FROM subway s
    JOIN ticket_goods g ON g.gd_id = s.gd_id AND g.day = DATE '9999-12-31'
    JOIN ticket_type_map m ON m.subway_ticket_type_id = s.gd_id AND m.day = DATE '9999-12-31'
    JOIN surface p ON p.window_days = s.window_days
        AND p.ticket_code = s.crd_no AND p.ticket_type = m.public_ticket_type_nm
), counts AS (
    SELECT window_days, count(crd_no) AS links,
        count(DISTINCT (hash_ticket_uid, crd_no, gd_id)) FILTER (crd_no IS NOT NULL) AS tickets
    FROM lengths LEFT JOIN found USING (window_days)
    GROUP BY ALL
)
SELECT *, links / nullif(max(links) OVER (), 0) AS link_share FROM counts
