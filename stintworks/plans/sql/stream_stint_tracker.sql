-- uses: typed_laps
SELECT race_year, event_name, session_name, driver, count(DISTINCT lap_number) OVER car AS laps_seen,
    lap_number AS last_lap, stint, tyre_life, compound,
    min(lap_number) FILTER (stint = 2 AND NOT deleted) OVER car AS first_pit_lap,
    min(lap_time) FILTER (NOT deleted) OVER car AS best_lap_us
FROM typed_laps
WHERE driver IS NOT NULL AND lap_number IS NOT NULL
WINDOW car AS (PARTITION BY race_year, event_name, session_name, driver)
QUALIFY 1 = row_number() OVER (car ORDER BY lap_number DESC, stint DESC, tyre_life DESC, compound DESC)
