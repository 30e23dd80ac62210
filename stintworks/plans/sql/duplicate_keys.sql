SELECT 'race_events' AS table_name, race_year, event_name, NULL::VARCHAR AS session_name, NULL::VARCHAR AS driver,
    NULL::BIGINT AS lap_number, count(*) AS row_count, count(DISTINCT whole_row) AS version_count
FROM race_events whole_row GROUP BY race_year, event_name HAVING count(*) > 1
UNION ALL
SELECT 'race_results', race_year, event_name, session_name, abbreviation, NULL, count(*), count(DISTINCT whole_row)
FROM race_results whole_row GROUP BY race_year, event_name, session_name, abbreviation HAVING count(*) > 1
UNION ALL
SELECT 'laps', race_year, event_name, session_name, driver, lap_number, count(*), count(DISTINCT whole_row)
FROM laps whole_row GROUP BY race_year, event_name, session_name, driver, lap_number HAVING count(*) > 1
