-- Each ticket's rides, cut into journeys at pauses of more than 90 minutes.
WITH pairings AS (
    SELECT DISTINCT subway_ticket_type_id AS gd_id, public_ticket_type_nm AS ticket_type
    FROM ticket_type_map
    WHERE day = DATE '9999-12-31'
), tickets AS (
    SELECT DISTINCT crd_no, gd_id FROM subway_passages
    WHERE crd_no IS NOT NULL AND gd_id IS NOT NULL
), rides AS (
    SELECT crd_no AS ticket_num, gd_id AS ticket_type_id, 'subway' AS feed, psg_date AS moment
    FROM tickets JOIN subway_passages USING (crd_no, gd_id)
    WHERE psg_date IS NOT NULL
    UNION
    SELECT crd_no, gd_id, 'surface', pass_datetime
    FROM tickets
    JOIN pairings m USING (gd_id)
    JOIN surface_passes p ON p.ticket_code = crd_no AND p.ticket_type = m.ticket_type
    WHERE pass_datetime IS NOT NULL
), timeline AS (
    SELECT ticket_num, ticket_type_id, row_number() OVER in_order AS ride_no, feed, moment,
        lag(feed) OVER in_order AS previous_feed, lag(moment) OVER in_order AS previous_moment
    FROM rides
    WINDOW in_order AS (PARTITION BY ticket_num, ticket_type_id ORDER BY moment, feed = 'surface')
), numbered AS (
    SELECT *, count(*) FILTER (moment > previous_moment + INTERVAL 90 MINUTE)
        OVER (PARTITION BY ticket_num, ticket_type_id ORDER BY ride_no) AS journey
    FROM timeline
)
SELECT ticket_num, ticket_type_id, min(moment) AS started_at, max(moment) AS ended_at,
    arg_min(feed, ride_no) AS first_feed, count(*) FILTER (feed = 'subway') AS subway_rides,
    count(*) FILTER (feed = 'surface') AS surface_rides,
    count(*) FILTER (feed <> previous_feed AND moment <= previous_moment + INTERVAL 90 MINUTE)
        AS feed_changes
FROM numbered
GROUP BY ticket_num, ticket_type_id, journey
