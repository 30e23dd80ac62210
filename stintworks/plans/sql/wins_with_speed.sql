-- uses: enriched_laps
SELECT race_year, driver, full_name, count(*) FILTER (final_position = 1) AS wins,
    round(avg(sector1_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed
FROM enriched_laps JOIN race_results USING (race_year, event_name, session_name)
WHERE session_name = 'Race' AND abbreviation = driver
GROUP BY ALL
