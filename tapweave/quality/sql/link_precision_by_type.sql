-- The latest decided verdict on each linked number, with Wilson's 95% interval per type.
WITH linked AS (
    SELECT DISTINCT s.crd_no AS ticket_num, s.gd_id AS ticket_type_id
    FROM (SELECT DISTINCT crd_no, gd_id FROM subway_passages) s
    JOIN ticket_goods g ON g.gd_id = s.gd_id AND g.day = DATE '9999-12-31'
    JOIN ticket_type_map m ON m.subway_ticket_type_id = s.gd_id AND m.day = DATE '9999-12-31'
    JOIN surface_passes p ON p.ticket_code = s.crd_no AND p.ticket_type = m.public_ticket_type_nm
), verdicts AS (
    SELECT ticket_num, ticket_type_id, same_ticket
    FROM link_reviews
    WHERE same_ticket IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY ticket_num, ticket_type_id ORDER BY reviewed_dt DESC NULLS LAST, review_id DESC
    ) = 1
), types AS (
    SELECT ticket_type_id, count(*) AS linked_numbers, count(same_ticket) AS reviewed,
        count(*) FILTER (same_ticket = 1) AS confirmed
    FROM linked LEFT JOIN verdicts USING (ticket_num, ticket_type_id)
    GROUP BY ALL
), intervals AS (
    SELECT *, 1.96::DOUBLE AS z, nullif(reviewed, 0) AS n, confirmed / n AS p,
        (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM types
)
SELECT ticket_type_id, linked_numbers, reviewed, confirmed, round(p, 4) AS confirmed_share,
    abs(round(centre - margin, 4)) AS lower_bound, round(centre + margin, 4) AS upper_bound
FROM intervals
