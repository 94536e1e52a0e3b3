-- The share of each month's new numbers that is active in each later month.
WITH feeds AS (
    SELECT 'subway' AS feed, crd_no AS ticket_num, psg_date AS moment, load_dttm, day
    FROM subway_passages
    UNION ALL
    SELECT 'surface', ticket_code, pass_datetime, load_dttm, day FROM surface_passes
), months AS (
    SELECT DISTINCT ticket_num, date_trunc('month', day)::DATE AS month FROM feeds
    WHERE ticket_num IS NOT NULL AND day IS NOT NULL
), cohorts AS (
    SELECT ticket_num, min(month) AS cohort_month,
        count(*) OVER (PARTITION BY min(month)) AS cohort_cards
    FROM months
    GROUP BY ticket_num
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(*) AS active_cards, cohort_cards, count(*) / cohort_cards AS retention
FROM months JOIN cohorts USING (ticket_num)
GROUP BY cohort_month, months_since, cohort_cards
