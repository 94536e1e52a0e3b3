-- Every record number of the extract or of a booking, with the first fault that applies.
WITH records AS (
    SELECT record_no,
        CASE WHEN regexp_full_match(ticket_num, '[0-9]{1,18}')
            THEN TRY_CAST(ticket_num AS BIGINT) END AS number,
        CASE WHEN regexp_full_match(period_from_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(period_from_dt AS DATE) END AS first_day,
        CASE WHEN regexp_full_match(period_to_dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(period_to_dt AS DATE) END AS last_day
    FROM period_extract
), checked AS (
    SELECT record_no,
        (number IS NOT NULL AND first_day BETWEEN DATE '0001-01-01' AND last_day) IS TRUE AS is_valid
    FROM records
), priced AS (
    SELECT record_no, is_valid, count(payment_id) AS bookings, coalesce(sum(amount), 0)::BIGINT AS price
    FROM checked FULL JOIN period_payments USING (record_no)
    GROUP BY ALL
)
SELECT record_no,
    CASE WHEN is_valid IS NULL THEN 'unknown_record'
         WHEN price < 0 THEN 'over_refunded'
         WHEN NOT is_valid AND price > 0 THEN 'paid_but_invalid'
         WHEN is_valid AND bookings = 0 THEN 'unpaid' END AS fault,
    bookings, price
FROM priced
WHERE fault IS NOT NULL
