-- Passages with the figures of their ticket, as a window.
SELECT psg_id, hash_ticket_uid, crd_no AS ticket_num, gd_id AS ticket_type_id, psg_date,
    min(psg_date) OVER ticket AS first_moment, max(psg_date) OVER ticket AS last_moment,
    (count(DISTINCT psg_date) OVER ticket)::INTEGER AS moment_cnt
FROM subway_passages
WINDOW ticket AS (PARTITION BY hash_ticket_uid, crd_no, gd_id)
