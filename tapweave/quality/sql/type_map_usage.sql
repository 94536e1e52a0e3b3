-- Each current pairing with its numbers in either feed, in both, and in both on one day.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS ticket_type_id, public_ticket_type_nm
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
        AND subway_ticket_type_id IS NOT NULL AND public_ticket_type_nm IS NOT NULL
), subway AS (
    SELECT DISTINCT gd_id, crd_no, day FROM subway_passages
), surface AS (
    SELECT DISTINCT ticket_type, ticket_code, day FROM surface_passes
), matches AS (
    SELECT gd_id AS ticket_type_id, ticket_type AS public_ticket_type_nm,
        count(DISTINCT crd_no) AS linked, count(DISTINCT crd_no) FILTER (s.day = p.day) AS same_day
    FROM subway s JOIN surface p ON ticket_code = crd_no
    GROUP BY ALL
)
SELECT ticket_type_id, public_ticket_type_nm,
    (SELECT count(DISTINCT crd_no) FROM subway WHERE gd_id = ticket_type_id) AS subway_cards,
    (SELECT count(DISTINCT ticket_code) FROM surface WHERE ticket_type = public_ticket_type_nm)
        AS surface_cards,
    coalesce(linked, 0) AS linked_cards, coalesce(same_day, 0) AS same_day_cards
FROM pairings LEFT JOIN matches USING (ticket_type_id, public_ticket_type_nm)
