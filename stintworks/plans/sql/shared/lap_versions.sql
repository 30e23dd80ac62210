-- Each race lap with each pair of splits that it was sent with.
-- uses: typed_laps
SELECT race_year, event_name, translate(event_name, ' /', '__') AS event_dir, driver, lap_number,
    sector1_session_time AS split1_us, sector2_session_time AS split2_us,
    [min(sector1_time), min(sector2_time), min(sector3_time)] AS timed_us
FROM typed_laps
WHERE session_name = 'Race' AND driver IS NOT NULL AND lap_number IS NOT NULL
GROUP BY ALL
