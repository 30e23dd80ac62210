-- uses: enriched_laps
SELECT race_year, event_name, driver,
    round(favg(track_temp)::DECIMAL(30, 11), 1)::DOUBLE AS avg_track_temp,
    round(favg(sector1_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed
FROM enriched_laps JOIN weather USING (race_year, event_name, session_name)
WHERE session_name = 'Race'
GROUP BY ALL
