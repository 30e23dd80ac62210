WITH versions AS (
    SELECT *, count(*) AS copies FROM race_results GROUP BY ALL
), listed AS (
    SELECT DISTINCT race_year, event_name, [session1, session2, session3, session4, session5] AS slots FROM race_events
)
SELECT race_year, event_name, session_name, abbreviation, driver_number, final_position, copies,
    CASE WHEN abbreviation IS NULL THEN 'no_driver' WHEN slots IS NULL THEN 'no_event'
        WHEN NOT list_contains(slots, session_name) THEN 'no_session'
        WHEN count(*) OVER (PARTITION BY race_year, event_name, session_name, abbreviation) > 1 THEN 'conflict'
        ELSE 'loaded' END AS verdict
FROM versions LEFT JOIN listed USING (race_year, event_name)
