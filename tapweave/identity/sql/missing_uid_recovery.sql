-- For each tap without a chip hash, the same number's nearest tap that has one.
WITH unread AS (
    SELECT DISTINCT crd_no, psg_date FROM subway_passages
    WHERE hash_ticket_uid IS NULL AND crd_no IS NOT NULL AND psg_date IS NOT NULL
)
SELECT u.crd_no AS ticket_num, u.psg_date, d.hash_ticket_uid AS recovered_uid,
    d.psg_date AS donor_moment
FROM unread u
LEFT JOIN subway_passages d
    ON d.crd_no = u.crd_no AND d.hash_ticket_uid IS NOT NULL AND d.psg_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY u.crd_no, u.psg_date
    ORDER BY abs(epoch_us(d.psg_date) - epoch_us(u.psg_date)), d.psg_date, d.hash_ticket_uid
) = 1
