-- uses: extracted_rows
SELECT race_year, event_name, session_name, bool_or(dataset = 'sessions') AS scheduled,
    count(*) FILTER (dataset = 'laps') AS lap_rows, count(*) FILTER (dataset = 'results') AS result_rows,
    count(*) FILTER (dataset = 'weather') AS weather_rows, count(*) FILTER (dataset = 'race_control') AS message_rows,
    count(*) FILTER (dataset = 'telemetry') AS telemetry_rows
FROM extracted_rows
WHERE race_year BETWEEN 2021 AND 2025
GROUP BY ALL
