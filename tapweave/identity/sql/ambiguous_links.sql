-- Surface tickets with several claimants, and the most claims that cover one day.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), claims AS (
    SELECT p.ticket_code, p.ticket_type, s.hash_ticket_uid, s.gd_id,
        min(s.day) AS first_day, max(s.day) AS last_day
    FROM subway_passages s
    JOIN pairings m ON m.gd_id = s.gd_id
    JOIN surface_passes p ON p.ticket_code = s.crd_no AND p.ticket_type = m.ticket_type
    WHERE year(s.day) = 2025 AND year(p.day) = 2025 AND s.hash_ticket_uid IS NOT NULL
        AND s.gd_id IN (SELECT gd_id FROM ticket_goods WHERE day = DATE '9999-12-31')
    GROUP BY ALL
)
SELECT ticket_code, ticket_type, count(*) AS claimants, count(DISTINCT hash_ticket_uid) AS uid_cnt,
    count(DISTINCT gd_id) AS type_cnt, max((
        SELECT count(*) FROM claims o
        WHERE o.ticket_code = c.ticket_code AND o.ticket_type = c.ticket_type
            AND c.first_day BETWEEN o.first_day AND o.last_day
    )) AS peak_claimants
FROM claims c
GROUP BY ticket_code, ticket_type
HAVING count(*) > 1
