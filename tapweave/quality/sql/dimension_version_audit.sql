-- Passages on days for which their type has no goods version, several, or no pairing.
WITH counted AS (
    SELECT psg_id, gd_id, day, (
        SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_goods) g
        WHERE g.gd_id = s.gd_id AND s.day BETWEEN g.valid_from AND g.day
    ) AS goods, (
        SELECT count(public_ticket_type_nm) FROM ticket_type_map m
        WHERE m.subway_ticket_type_id = s.gd_id AND s.day BETWEEN m.valid_from AND m.day
    ) AS pairings
    FROM subway_passages s
    WHERE gd_id IS NOT NULL AND day IS NOT NULL
), problems AS (
    SELECT *, 'no_goods' AS problem FROM counted WHERE goods = 0
    UNION ALL
    SELECT *, 'several_goods' FROM counted WHERE goods > 1
    UNION ALL
    SELECT *, 'no_map' FROM counted WHERE pairings = 0
)
SELECT gd_id AS ticket_type_id, problem, count(DISTINCT psg_id) AS passages,
    count(DISTINCT day) AS day_cnt, min(day) AS first_day, max(day) AS last_day
FROM problems
GROUP BY ALL
