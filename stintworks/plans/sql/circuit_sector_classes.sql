-- uses: wide_laps
SELECT race_year, event_name, country,
    round(avg(sector1_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS sector1_avg_speed,
    round(avg(sector2_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS sector2_avg_speed,
    round(avg(sector3_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS sector3_avg_speed,
    CASE WHEN round(avg(sector1_speed_avg), 9) > 200 THEN 'High Speed'
        WHEN round(avg(sector1_speed_avg), 9) > 150 THEN 'Medium Speed' ELSE 'Low Speed' END AS sector1_type
FROM wide_laps
WHERE session_name = 'Race'
GROUP BY ALL
