-- uses: typed_laps
SELECT race_year, event_name, driver, team, compound, tyre_life, avg(lap_time) / 1e6 AS avg_lap_seconds
FROM typed_laps
WHERE session_name = 'Race' AND NOT deleted AND lap_time IS NOT NULL AND compound IN ('SOFT', 'MEDIUM', 'HARD')
GROUP BY ALL
