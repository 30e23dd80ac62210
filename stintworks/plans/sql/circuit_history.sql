-- uses: wide_laps
SELECT country, event_name, race_year, driver,
    printf('%02d:%02d:%02d.%06d', min(sec) // 3600, min(sec) % 3600 // 60, min(sec) % 60, min(lap_time) % 1000000)
        AS best_lap,
    count(*) AS total_laps,
    round(avg(sector1_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_s1,
    round(avg(sector2_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_s2,
    round(avg(sector3_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_s3
FROM wide_laps
WHERE session_name = 'Race'
GROUP BY ALL
HAVING count(*) > 10
