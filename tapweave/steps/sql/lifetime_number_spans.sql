-- The first and last date of every number: the least and greatest of the two feeds' own.
WITH subway AS (
    SELECT crd_no AS ticket_num, min(psg_date) AS first_at, max(psg_date) AS last_at
    FROM subway_passages GROUP BY ALL
), surface AS (
    SELECT ticket_code AS ticket_num, min(pass_datetime) AS first_at, max(pass_datetime) AS last_at
    FROM surface_passes GROUP BY ALL
)
SELECT ticket_num, least(s.first_at, p.first_at)::DATE AS min_dt,
    greatest(s.last_at, p.last_at)::DATE AS max_dt
FROM subway s FULL JOIN surface p USING (ticket_num)
WHERE ticket_num IS NOT NULL
