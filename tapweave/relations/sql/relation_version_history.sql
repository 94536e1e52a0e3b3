-- Runs of consecutive snapshots in which a link has the same figures.
WITH snapshots AS (
    SELECT period_to_dt, row_number() OVER (ORDER BY period_to_dt) AS snapshot_no,
        coalesce(lead(period_to_dt) OVER (ORDER BY period_to_dt) - 1, DATE '9999-12-31') AS valid_to
    FROM (SELECT DISTINCT period_to_dt FROM ticket_relations WHERE period_to_dt IS NOT NULL)
), states AS (
    SELECT hash_ticket_uid, ticket_num, ticket_type_id,
        subway_ticket_type_nm, public_ticket_type_nm,
        period_to_dt, min(min_dt) AS min_dt, max(max_dt) AS max_dt,
        max(relation_cnt) AS relation_cnt
    FROM ticket_relations
    GROUP BY ALL
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm,
            public_ticket_type_nm, min_dt, max_dt, relation_cnt
        ORDER BY snapshot_no
    ) AS run
    FROM states JOIN snapshots USING (period_to_dt)
), versions AS (
    SELECT hash_ticket_uid, ticket_num, ticket_type_id,
        subway_ticket_type_nm, public_ticket_type_nm,
        min_dt, max_dt, relation_cnt, run, min(period_to_dt) AS valid_from, max(valid_to) AS day
    FROM runs
    GROUP BY ALL
)
SELECT * EXCLUDE (run) FROM versions
