-- The labelled car feed of past races, with the columns of telemetry.
-- uses: labelled_feed, calendar
SELECT race_year, translate(event_name, ' /', '__') AS event_dir, driver, lap_number,
    printf('%d days %02d:%02d:%02d.%06d', session_time // 86400000000, session_time // 3600000000 % 24,
        session_time // 60000000 % 60, session_time // 1000000 % 60, session_time % 1000000) AS session_time,
    rpm, speed, n_gear, throttle, brake, drs, NULL::DOUBLE AS distance, NULL::VARCHAR AS car_status
FROM labelled_feed JOIN calendar USING (race_year, event_name)
WHERE session_name = 'Race' AND driver IS NOT NULL AND event_date <= DATE '2025-07-01' AND event_format != 'testing'
