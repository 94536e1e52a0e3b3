-- The figures of each subway ticket, as a window whose rows are then made distinct.
SELECT DISTINCT hash_ticket_uid, crd_no AS ticket_num, gd_id AS ticket_type_id,
    min(psg_date) OVER ticket AS first_moment, max(psg_date) OVER ticket AS last_moment,
    count(DISTINCT psg_date) OVER ticket AS moment_cnt
FROM subway_passages
WINDOW ticket AS (PARTITION BY hash_ticket_uid, crd_no, gd_id)
