-- The differences between two link runs.
WITH runs (period_from_dt, period_to_dt) AS (
    VALUES (DATE '2024-12-01', DATE '2025-11-30'), (DATE '2025-01-01', DATE '2025-12-31')
), pairs AS (
    SELECT period_from_dt, period_to_dt,
        s.hash_ticket_uid, s.crd_no AS ticket_num, s.gd_id AS ticket_type_id,
        g.name AS subway_ticket_type_nm, m.public_ticket_type_nm, s.psg_date, p.pass_datetime
    FROM runs
    JOIN subway_passages s ON s.day BETWEEN period_from_dt AND period_to_dt
    JOIN ticket_goods g ON g.gd_id = s.gd_id AND g.day = DATE '9999-12-31'
    JOIN ticket_type_map m
        ON m.subway_ticket_type_id = s.gd_id AND m.day = DATE '9999-12-31'
    JOIN surface_passes p ON p.ticket_code = s.crd_no
        AND p.ticket_type = m.public_ticket_type_nm
    WHERE p.day BETWEEN period_from_dt AND period_to_dt
), links AS (
    SELECT DISTINCT
        period_from_dt, period_to_dt,
        hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm, public_ticket_type_nm,
        least(min(psg_date) OVER ticket, min(pass_datetime) OVER ticket)::DATE AS min_dt,
        greatest(max(psg_date) OVER ticket, max(pass_datetime) OVER ticket)::DATE AS max_dt,
        (count(DISTINCT psg_date) OVER ticket + count(DISTINCT pass_datetime) OVER ticket)::INTEGER
            AS relation_cnt
    FROM pairs
    WINDOW ticket AS (PARTITION BY period_to_dt, hash_ticket_uid, ticket_num, ticket_type_id)
)
SELECT coalesce(o.hash_ticket_uid, n.hash_ticket_uid) AS hash_ticket_uid,
    coalesce(o.ticket_num, n.ticket_num) AS ticket_num,
    coalesce(o.ticket_type_id, n.ticket_type_id) AS ticket_type_id,
    coalesce(o.subway_ticket_type_nm, n.subway_ticket_type_nm) AS subway_ticket_type_nm,
    coalesce(o.public_ticket_type_nm, n.public_ticket_type_nm) AS public_ticket_type_nm,
    CASE WHEN o.period_to_dt IS NULL THEN 'added' WHEN n.period_to_dt IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    o.min_dt AS old_min_dt, o.max_dt AS old_max_dt, o.relation_cnt AS old_relation_cnt,
    n.min_dt AS new_min_dt, n.max_dt AS new_max_dt, n.relation_cnt AS new_relation_cnt
FROM (SELECT * FROM links WHERE period_to_dt = DATE '2025-11-30') o
FULL JOIN (SELECT * FROM links WHERE period_to_dt = DATE '2025-12-31') n
    ON o.hash_ticket_uid IS NOT DISTINCT FROM n.hash_ticket_uid
    AND o.ticket_num IS NOT DISTINCT FROM n.ticket_num
    AND o.ticket_type_id IS NOT DISTINCT FROM n.ticket_type_id
    AND o.subway_ticket_type_nm IS NOT DISTINCT FROM n.subway_ticket_type_nm
    AND o.public_ticket_type_nm IS NOT DISTINCT FROM n.public_ticket_type_nm
WHERE o.min_dt IS DISTINCT FROM n.min_dt OR o.max_dt IS DISTINCT FROM n.max_dt
    OR o.relation_cnt IS DISTINCT FROM n.relation_cnt
