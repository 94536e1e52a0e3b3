-- The weekday of the date with which each period's start text begins.
WITH parsed AS (
    SELECT record_no, left(period_from_dt, 10) AS date_text,
        CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND date_text NOT LIKE '0000%' THEN try_cast(date_text AS DATE) END AS parsed_dt
    FROM period_extract
)
SELECT record_no, isodow(parsed_dt)::INTEGER AS week_day,
    date_text IS NOT NULL AND parsed_dt IS NULL AS malformed
FROM parsed
