-- The most recently written row of every link.
SELECT hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm, public_ticket_type_nm,
    min_dt, max_dt, relation_cnt, process_dttm, count(DISTINCT day) OVER link AS partition_cnt
FROM ticket_relations
WINDOW link AS (PARTITION BY
    hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm, public_ticket_type_nm
)
QUALIFY row_number() OVER (
    link ORDER BY process_dttm DESC NULLS LAST, relation_cnt DESC NULLS LAST,
        max_dt DESC NULLS LAST, min_dt DESC NULLS LAST
) = 1
