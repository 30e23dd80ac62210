-- uses: wide_laps
SELECT country, race_year, event_name, team, count(*) AS total_laps,
    round(avg(sector1_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed
FROM wide_laps
WHERE session_name = 'Race' AND country IS NOT NULL
GROUP BY ALL
