-- One row for each row of the lake's six session datasets.
-- uses: past_calendar, past_sessions, labelled_feed
SELECT *
FROM (
    SELECT 'sessions' AS dataset, race_year, event_name, session_name FROM past_sessions
    UNION ALL SELECT 'laps', race_year, event_name, session_name FROM laps
    UNION ALL SELECT 'results', race_year, event_name, session_name FROM race_results
    UNION ALL SELECT 'weather', race_year, event_name, session_name FROM weather
    UNION ALL SELECT 'race_control', race_year, event_name, session_name FROM race_control
    UNION ALL SELECT 'telemetry', race_year, event_name, session_name FROM labelled_feed WHERE lap_number IS NOT NULL
) SEMI JOIN past_calendar USING (race_year, event_name)
WHERE session_name IN ('Race', 'Sprint')
