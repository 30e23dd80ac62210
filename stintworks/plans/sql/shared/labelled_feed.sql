-- Every car sample with the first lap that holds it.
-- uses: typed_feed, typed_laps
WITH chosen AS (
    SELECT race_year, event_name, session_name, driver_number, session_time, driver, lap_number
    FROM typed_feed JOIN typed_laps USING (race_year, event_name, session_name, driver_number)
    WHERE lap_number IS NOT NULL AND lap_start_time <= session_time AND session_time < lap_end_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY race_year, event_name, session_name, driver_number, session_time
        ORDER BY lap_number, driver NULLS LAST
    )
)
SELECT race_year, event_name, session_name, driver_number, sample_date, session_time,
    rpm, speed, n_gear, throttle, brake, drs, driver, lap_number
FROM typed_feed LEFT JOIN chosen USING (race_year, event_name, session_name, driver_number, session_time)
