-- Groups of numbers connected by shared chips, found by following every chain to its end.
WITH RECURSIVE feeds AS (
    SELECT 'subway' AS feed, crd_no AS ticket_num, psg_date AS moment, load_dttm, day
    FROM subway_passages
    UNION ALL
    SELECT 'surface', ticket_code, pass_datetime, load_dttm, day FROM surface_passes
), chips AS (
    SELECT DISTINCT crd_no, hash_ticket_uid FROM subway_passages WHERE crd_no IS NOT NULL
), reach AS (
    SELECT crd_no AS ticket_num, crd_no AS reached FROM chips
    UNION
    SELECT r.ticket_num, b.crd_no
    FROM reach r JOIN chips a ON a.crd_no = r.reached JOIN chips b USING (hash_ticket_uid)
), members AS (
    SELECT ticket_num, min(reached) AS group_num FROM reach GROUP BY ticket_num
), sizes AS (
    SELECT group_num, count(DISTINCT crd_no) AS group_numbers,
        count(DISTINCT hash_ticket_uid) AS group_uids
    FROM members JOIN chips ON crd_no = ticket_num
    GROUP BY group_num
), spans AS (
    SELECT group_num, min(moment)::DATE AS min_dt, max(moment)::DATE AS max_dt
    FROM members JOIN feeds USING (ticket_num)
    GROUP BY group_num
)
SELECT ticket_num, group_num, group_numbers, group_uids, min_dt, max_dt
FROM members JOIN sizes USING (group_num) JOIN spans USING (group_num)
