-- The partition name of every relation row, checked and read as a date.
WITH parsed AS (
    SELECT ticket_num, day,
        CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND day NOT LIKE '0000%' THEN try_cast(day AS DATE) END AS parsed_dt
    FROM ticket_relations
)
SELECT ticket_num, 'day' AS field_name, day AS date_text, parsed_dt IS NOT NULL AS is_valid,
    parsed_dt
FROM parsed
