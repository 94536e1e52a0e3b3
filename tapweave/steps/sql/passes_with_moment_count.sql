-- Every pass with the number of distinct moments of its surface ticket.
SELECT pass_id, ticket_code, ticket_type, pass_datetime,
    (count(DISTINCT pass_datetime) OVER ticket)::INTEGER AS moment_cnt
FROM surface_passes
WINDOW ticket AS (PARTITION BY ticket_code, ticket_type)
