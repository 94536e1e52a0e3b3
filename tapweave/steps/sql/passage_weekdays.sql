-- The ISO weekday of each passage's moment and of its service day.
SELECT psg_id, isodow(psg_date)::INTEGER AS moment_week_day,
    isodow(day)::INTEGER AS service_week_day
FROM subway_passages
