-- Both dates of every sold period, checked and parsed.
WITH texts AS (
    SELECT record_no, 'period_from_dt' AS field_name, period_from_dt AS date_text
    FROM period_extract
    UNION ALL
    SELECT record_no, 'period_to_dt', period_to_dt FROM period_extract
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND date_text NOT LIKE '0000%' THEN try_cast(date_text AS DATE) END AS parsed_dt
    FROM texts
)
SELECT record_no, field_name, date_text, parsed_dt IS NOT NULL AS is_valid, parsed_dt FROM parsed
