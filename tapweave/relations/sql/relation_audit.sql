-- Each partition's violations of the rules that a link run keeps.
WITH conflicts AS (
    SELECT day FROM ticket_relations r
    GROUP BY day,
        hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm, public_ticket_type_nm
    HAVING count(DISTINCT r) > 1
), uneven AS (
    SELECT day FROM ticket_relations
    GROUP BY day, hash_ticket_uid, ticket_num, ticket_type_id
    HAVING count(DISTINCT (min_dt, max_dt, relation_cnt)) > 1
)
SELECT day, count(*) AS row_cnt, count(*) - count(DISTINCT r) AS copied_rows,
    (SELECT count(*) FROM conflicts c WHERE c.day = r.day) AS conflicting_keys,
    (SELECT count(*) FROM uneven u WHERE u.day = r.day) AS uneven_tickets,
    count(*) FILTER (ticket_num IS NULL OR ticket_type_id IS NULL OR public_ticket_type_nm IS NULL)
        AS null_keys,
    count(*) FILTER (min_dt > max_dt OR (min_dt IS NULL) <> (max_dt IS NULL)) AS bad_spans,
    count(*) FILTER (relation_cnt IS NULL OR relation_cnt < 0) AS bad_counts,
    count(*) FILTER (probability IS NULL OR probability NOT BETWEEN 0 AND 1) AS bad_probabilities,
    count(*) FILTER (period_to_dt IS NULL OR period_to_dt::VARCHAR <> day) AS misfiled_rows
FROM ticket_relations r
GROUP BY day
