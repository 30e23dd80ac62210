-- The races and sprints of past events, each from the first slot that names it.
-- uses: past_calendar
SELECT race_year, event_name, session_name,
    CASE session_name
        WHEN session1 THEN session1_date_utc WHEN session2 THEN session2_date_utc WHEN session3 THEN session3_date_utc
        WHEN session4 THEN session4_date_utc ELSE session5_date_utc
    END AS session_date,
    round_number, event_date
FROM (SELECT *, unnest(['Race', 'Sprint']) AS session_name FROM past_calendar)
WHERE session_name IN (session1, session2, session3, session4, session5)
