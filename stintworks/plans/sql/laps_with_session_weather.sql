-- uses: green_wide_laps
WITH sessions AS (
    SELECT race_year, event_name, session_name,
        round(avg(track_temp)::DECIMAL(30, 11), 1)::DOUBLE AS avg_track_temp,
        round(avg(air_temp)::DECIMAL(30, 11), 1)::DOUBLE AS avg_air_temp,
        round(avg(humidity)::DECIMAL(30, 11), 1)::DOUBLE AS avg_humidity,
        round(avg(pressure)::DECIMAL(30, 11), 1)::DOUBLE AS avg_pressure,
        round(avg(wind_speed)::DECIMAL(30, 11), 1)::DOUBLE AS avg_wind_speed,
        min(track_temp) AS min_track_temp, max(track_temp) AS max_track_temp, bool_or(rainfall)::BIGINT AS had_rainfall
    FROM weather
    GROUP BY ALL
)
SELECT event_name, race_year, country, driver, team, lap_number, compound, tyre_life, sec AS lap_seconds,
    sector1_time // 1000000 AS sector1_seconds, sector2_time // 1000000 AS sector2_seconds,
    sector3_time // 1000000 AS sector3_seconds, sector1_speed_avg, sector2_speed_avg, sector3_speed_avg,
    sessions.* EXCLUDE (race_year, event_name, session_name)
FROM green_wide_laps JOIN sessions USING (race_year, event_name, session_name)
WHERE sec BETWEEN 60 AND 180 AND race_year >= 2021
