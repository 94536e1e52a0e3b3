-- Each partition's link keys against a link run over the widest window that its rows name.
WITH windows AS (
    SELECT day AS part, min(period_from_dt) AS first_day, max(period_to_dt) AS last_day
    FROM ticket_relations GROUP BY ALL
), subway AS (
    SELECT part, hash_ticket_uid, crd_no, gd_id,
        min(psg_date) AS earliest, max(psg_date) AS latest, count(DISTINCT psg_date) AS moments
    FROM windows JOIN subway_passages ON day BETWEEN first_day AND last_day
    GROUP BY ALL
), surface AS (
    SELECT part, ticket_code AS crd_no, subway_ticket_type_id AS gd_id,
        min(pass_datetime) AS earliest, max(pass_datetime) AS latest,
        count(DISTINCT pass_datetime) AS moments, list(DISTINCT ticket_type) AS names
    FROM windows
    JOIN surface_passes p ON p.day BETWEEN first_day AND last_day
    JOIN ticket_type_map m ON m.public_ticket_type_nm = ticket_type AND m.day = DATE '9999-12-31'
    GROUP BY ALL
), sides AS (
    SELECT day, hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm,
        public_ticket_type_nm, min_dt, max_dt, relation_cnt, true AS is_stored
    FROM ticket_relations
    UNION
    SELECT part, hash_ticket_uid, crd_no, gd_id, g.name, unnest(p.names),
        least(s.earliest, p.earliest)::DATE, greatest(s.latest, p.latest)::DATE,
        s.moments + p.moments, false
    FROM subway s
    JOIN surface p USING (part, crd_no, gd_id)
    JOIN ticket_goods g USING (gd_id)
    WHERE g.day = DATE '9999-12-31'
), link_keys AS (
    SELECT day, bool_or(is_stored) AS in_table, bool_or(NOT is_stored) AS in_run,
        count(DISTINCT (min_dt, max_dt, relation_cnt)) AS variants
    FROM sides
    GROUP BY day, hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm,
        public_ticket_type_nm
)
SELECT day,
    count(*) FILTER (in_table AND in_run AND variants = 1) AS confirmed,
    count(*) FILTER (in_table AND in_run AND variants > 1) AS other_figures,
    count(*) FILTER (NOT in_run) AS unsupported,
    count(*) FILTER (NOT in_table) AS missing
FROM link_keys
GROUP BY day
