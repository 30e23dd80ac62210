-- Every pair of a clean lap on dry tyres and a track temperature of its starting minute.
-- uses: clean_laps, minute_readings
SELECT *
FROM (SELECT *, lap_start_time // 60000000 AS session_minute FROM clean_laps)
JOIN minute_readings USING (race_year, event_name, session_name, session_minute)
WHERE compound IN ('SOFT', 'MEDIUM', 'HARD') AND track_temp IS NOT NULL
