-- uses: standing_laps, minute_readings
SELECT event_name, race_year,
    CASE WHEN wind_speed < 2 THEN 'Low Wind (<2 km/h)' WHEN wind_speed < 5 THEN 'Moderate Wind (2-5 km/h)'
        ELSE 'High Wind (5+ km/h)' END AS wind_category,
    count(*) AS sample_size,
    round(avg(wind_speed)::DECIMAL(30, 11), 1)::DOUBLE AS avg_wind_speed,
    round(avg(sector1_time // 1000000)::DECIMAL(30, 11), 3)::DOUBLE AS sector1_avg_time,
    round(avg(sector2_time // 1000000)::DECIMAL(30, 11), 3)::DOUBLE AS sector2_avg_time,
    round(avg(sector3_time // 1000000)::DECIMAL(30, 11), 3)::DOUBLE AS sector3_avg_time
FROM (SELECT *, lap_start_time // 60000000 AS session_minute FROM standing_laps)
JOIN minute_readings USING (race_year, event_name, session_name, session_minute)
WHERE track_status < 4 AND sector1_time + sector2_time + sector3_time IS NOT NULL AND wind_speed IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
