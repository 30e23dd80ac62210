WITH cells AS (
    SELECT 'laps' AS table_name, column_name, text
    FROM laps UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        COLUMNS('_time$'), driver, compound, team, deleted_reason, event_name, session_name
    ))
    UNION ALL
    SELECT 'telemetry', column_name, text
    FROM telemetry UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        driver, event_dir, session_time, driver_ahead, lap_elapsed, sample_source, car_status
    ))
    UNION ALL
    SELECT 'race_results', column_name, text
    FROM race_results UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        * EXCLUDE (driver_number, final_position, grid_position, points, laps_done, race_year)
    ))
    UNION ALL
    SELECT 'weather', column_name, text
    FROM weather UNPIVOT INCLUDE NULLS (text FOR column_name IN (session_time, event_name, session_name))
    UNION ALL
    SELECT 'race_control', column_name, text
    FROM race_control UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        * EXCLUDE (sent_at, sector, racing_number, lap, race_year)
    ))
)
SELECT table_name, column_name, count(text) AS filled_count,
    count(*) FILTER (trim(text, ' ') LIKE '0 days %') AS prefixed_count, prefixed_count > 0 AS is_duration
FROM cells
GROUP BY table_name, column_name
