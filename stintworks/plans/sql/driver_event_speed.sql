-- uses: wide_laps
SELECT race_year, event_name, event_date, driver, avg(sector1_speed_avg) AS avg_speed
FROM wide_laps
WHERE driver IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
