-- uses: typed_telemetry
SELECT race_year, event_dir, driver, count(DISTINCT (lap_number, session_time)) FILTER (good) AS stored_samples,
    count(*) FILTER (NOT good) AS bad_rows, count(*) FILTER (good) - stored_samples AS dropped_repeats,
    min(session_time) FILTER (good) AS first_us, max(session_time) FILTER (good) AS last_us
FROM (SELECT *, lap_number IS NOT NULL AND session_time IS NOT NULL AS good FROM typed_telemetry)
GROUP BY race_year, event_dir, driver
