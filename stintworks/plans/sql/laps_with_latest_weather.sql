-- uses: typed_laps, typed_weather
SELECT l.race_year, l.event_name, l.session_name, driver, lap_number, lap_start_time AS lap_start_us,
    lap_time AS lap_time_us, session_time AS reading_us, track_temp, air_temp, humidity, wind_speed, rainfall
FROM (SELECT *, row_number() OVER () AS lap_id FROM typed_laps) l
LEFT JOIN typed_weather w
    ON l.race_year = w.race_year AND l.event_name = w.event_name AND l.session_name = w.session_name
    AND session_time <= lap_start_time
QUALIFY 1 = row_number() OVER (
    PARTITION BY lap_id
    ORDER BY session_time DESC, track_temp DESC, air_temp DESC, humidity DESC, wind_speed DESC, rainfall DESC
)
