-- Unknown surface codes compared with every subway number of a matching type and day.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), orphans AS (
    SELECT DISTINCT ticket_code, gd_id, day
    FROM surface_passes JOIN pairings USING (ticket_type)
    WHERE NOT EXISTS (SELECT 1 FROM subway_passages WHERE crd_no = ticket_code)
)
SELECT ticket_code, crd_no AS candidate_num, count(DISTINCT day) AS shared_days,
    count(*) OVER (PARTITION BY ticket_code) AS candidates
FROM orphans JOIN subway_passages USING (gd_id, day)
WHERE CASE WHEN length(ticket_code::VARCHAR) = length(crd_no::VARCHAR)
    THEN hamming(ticket_code::VARCHAR, crd_no::VARCHAR) END = 1
GROUP BY ticket_code, crd_no
