-- uses: typed_laps
SELECT race_year, event_name, driver, count(*) AS total_laps, avg(lap_time) / 1e6 AS avg_lap_seconds
FROM typed_laps
WHERE session_name = 'Race' AND NOT deleted AND track_status < 4 AND lap_time IS NOT NULL
    AND compound IN ('SOFT', 'MEDIUM', 'HARD')
GROUP BY ALL
