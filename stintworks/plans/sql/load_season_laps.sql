-- uses: stored_laps
SELECT race_year, event_name, event_date, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after,
    count(coalesce(sector1_speed_avg, sector2_speed_avg, sector3_speed_avg)) AS laps_with_speed,
    avg(sector1_speed_avg) AS avg_sector1_speed
FROM (SELECT *, event_date IS NULL OR event_date < DATE '2024-07-01' AS was_stored FROM stored_laps)
WHERE was_stored OR race_year IN (2024, 2025)
GROUP BY ALL
