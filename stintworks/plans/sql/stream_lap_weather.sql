-- uses: typed_laps, minute_readings
SELECT race_year, event_name, driver, lap_number, compound, lap_seconds, session_minute, session_time AS reading_us,
    track_temp, air_temp, humidity, wind_speed
FROM (SELECT *, lap_time // 1000000 AS lap_seconds, lap_start_time // 60000000 AS session_minute FROM typed_laps)
JOIN minute_readings USING (race_year, event_name, session_name, session_minute)
WHERE session_name = 'Race' AND NOT deleted AND track_status < 4 AND lap_seconds BETWEEN 60 AND 180
