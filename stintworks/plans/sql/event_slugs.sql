WITH names AS (
    SELECT *, translate(event_name, ' /', '__') AS event_dir, replace(event_dir, '_', ' ') AS restored_name
    FROM (SELECT race_year, event_name FROM race_events UNION SELECT race_year, event_name FROM laps)
)
SELECT *, restored_name = event_name AS round_trips, count(*) OVER (PARTITION BY race_year, event_dir) AS names_in_dir
FROM names
