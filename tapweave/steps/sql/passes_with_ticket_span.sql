-- Every pass with the first and last moment of its surface ticket.
SELECT pass_id, ticket_code, ticket_type, pass_datetime,
    min(pass_datetime) OVER ticket AS first_moment, max(pass_datetime) OVER ticket AS last_moment
FROM surface_passes
WINDOW ticket AS (PARTITION BY ticket_code, ticket_type)
