-- uses: wide_laps
SELECT event_date, event_name, driver, lap_number, compound, tyre_life,
    printf('%02d:%02d:%02d.%06d', sec // 3600, sec % 3600 // 60, sec % 60, lap_time % 1000000) AS lap_time,
    sector1_speed_avg, sector2_speed_avg, sector3_speed_avg
FROM wide_laps
WHERE session_name = 'Race' AND driver IS NOT NULL AND event_date IS NOT NULL
