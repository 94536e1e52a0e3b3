-- The year's links once each unread chip is replaced by that of the number's nearest tap.
WITH passages AS (
    SELECT DISTINCT hash_ticket_uid AS chip, crd_no, gd_id, psg_date,
        coalesce(psg_date, day + INTERVAL 12 HOURS) AS moment
    FROM subway_passages
    WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), nearest AS (
    SELECT u.crd_no, u.moment, d.chip AS nearest_chip
    FROM passages u JOIN passages d USING (crd_no)
    WHERE u.chip IS NULL AND d.chip IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY u.crd_no, u.moment
        ORDER BY abs(epoch_us(d.moment) - epoch_us(u.moment)), d.moment, d.chip
    ) = 1
), subway AS (
    SELECT coalesce(chip, nearest_chip) AS hash_ticket_uid, crd_no, gd_id,
        min(psg_date) AS earliest, max(psg_date) AS latest, count(DISTINCT psg_date) AS moments
    FROM passages LEFT JOIN nearest USING (crd_no, moment)
    GROUP BY ALL
), surface AS (
    SELECT ticket_code AS crd_no, subway_ticket_type_id AS gd_id,
        min(pass_datetime) AS earliest, max(pass_datetime) AS latest,
        count(DISTINCT pass_datetime) AS moments, list(DISTINCT ticket_type) AS names
    FROM surface_passes p
    JOIN ticket_type_map m ON m.public_ticket_type_nm = ticket_type AND m.day = DATE '9999-12-31'
    WHERE p.day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY ALL
), goods AS (
    SELECT DISTINCT gd_id, name FROM ticket_goods WHERE day = DATE '9999-12-31'
)
SELECT hash_ticket_uid, crd_no AS ticket_num, gd_id AS ticket_type_id,
    name AS subway_ticket_type_nm, unnest(p.names) AS public_ticket_type_nm,
    least(s.earliest, p.earliest)::DATE AS min_dt, greatest(s.latest, p.latest)::DATE AS max_dt,
    (s.moments + p.moments)::INTEGER AS relation_cnt
FROM subway s
JOIN surface p USING (crd_no, gd_id)
JOIN goods USING (gd_id)
