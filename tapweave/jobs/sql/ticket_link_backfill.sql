-- One link run for each of seven consecutive window ends.
WITH runs AS (
    SELECT DATE '2026-01-01' + n::INTEGER - 364 AS period_from_dt,
        DATE '2026-01-01' + n::INTEGER AS period_to_dt
    FROM range(7) days (n)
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
SELECT hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm, public_ticket_type_nm,
    min_dt, max_dt, relation_cnt, period_from_dt, period_to_dt, period_to_dt::VARCHAR AS day
FROM links
