-- Each snapshot's link keys against those of the snapshot before it.
WITH states AS (
    SELECT period_to_dt, dense_rank() OVER (ORDER BY period_to_dt) AS snapshot_no,
        (hash_ticket_uid, ticket_num, ticket_type_id, subway_ticket_type_nm, public_ticket_type_nm)
            AS link,
        (min(min_dt), max(max_dt), max(relation_cnt)) AS figures
    FROM ticket_relations
    WHERE period_to_dt IS NOT NULL
    GROUP BY period_to_dt, link
), compared AS (
    SELECT coalesce(n.snapshot_no, o.snapshot_no + 1) AS position, n.period_to_dt,
        o.snapshot_no IS NOT NULL AS in_old, n.snapshot_no IS NOT NULL AS in_new,
        o.figures IS DISTINCT FROM n.figures AS differs
    FROM states o
    FULL JOIN states n ON n.snapshot_no = o.snapshot_no + 1 AND n.link IS NOT DISTINCT FROM o.link
)
SELECT max(period_to_dt) AS period_to_dt, count(*) FILTER (in_new) AS links,
    count(*) FILTER (NOT in_old) AS appeared,
    count(*) FILTER (in_old AND in_new AND differs) AS changed,
    count(*) FILTER (NOT in_new) AS vanished
FROM compared
GROUP BY position
HAVING links > 0
