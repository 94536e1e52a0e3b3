-- The ticket link with an expiry date from the type's longest plausible validity.
WITH pairs AS (
    SELECT s.hash_ticket_uid, s.crd_no AS ticket_num, s.gd_id AS ticket_type_id,
        g.name AS subway_ticket_type_nm, m.public_ticket_type_nm, s.psg_date, p.pass_datetime
    FROM subway_passages s
    JOIN ticket_goods g ON g.gd_id = s.gd_id AND g.day = DATE '9999-12-31'
    JOIN ticket_type_map m
        ON m.subway_ticket_type_id = s.gd_id AND m.day = DATE '9999-12-31'
    JOIN surface_passes p ON p.ticket_code = s.crd_no
        AND p.ticket_type = m.public_ticket_type_nm
    WHERE s.day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
        AND p.day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), links AS (
    SELECT DISTINCT
        hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm, public_ticket_type_nm,
        least(min(psg_date) OVER ticket, min(pass_datetime) OVER ticket)::DATE AS min_dt,
        greatest(max(psg_date) OVER ticket, max(pass_datetime) OVER ticket)::DATE AS max_dt,
        (count(DISTINCT psg_date) OVER ticket + count(DISTINCT pass_datetime) OVER ticket)::INTEGER
            AS relation_cnt
    FROM pairs
    WINDOW ticket AS (PARTITION BY hash_ticket_uid, ticket_num, ticket_type_id)
), dated AS (
    SELECT * EXCLUDE (relation_cnt), min_dt - 1 + (
        SELECT max(valid_days) FROM ticket_goods
        WHERE gd_id = ticket_type_id AND day = DATE '9999-12-31' AND valid_days BETWEEN 1 AND 36500
    ) AS expire_dt
    FROM links
)
SELECT *, coalesce(max_dt > expire_dt, false) AS used_after_expiry FROM dated
