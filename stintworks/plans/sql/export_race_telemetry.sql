-- uses: labelled_feed, calendar
SELECT race_year, translate(event_name, ' /', '__') AS event_dir, driver, count(*) AS sample_count,
    count(DISTINCT lap_number) AS lap_count, min(session_time) AS first_us, max(session_time) AS last_us
FROM labelled_feed JOIN calendar USING (race_year, event_name)
WHERE session_name = 'Race' AND driver IS NOT NULL AND event_date <= DATE '2025-07-01' AND event_format != 'testing'
GROUP BY ALL
