-- uses: enriched_laps, typed_telemetry
WITH checked AS (
    SELECT race_year, event_name, driver,
        list_filter(
            [lap_start_time, sector1_session_time, sector2_session_time, sector3_session_time, lap_end_time],
            lambda clock: clock IS NOT NULL
        ) AS clocks,
        (
            SELECT count(*) FROM typed_telemetry t
            WHERE t.race_year = l.race_year AND t.event_dir = translate(l.event_name, ' /', '__')
                AND t.driver = l.driver AND t.lap_number = l.lap_number
                AND (t.session_time < l.lap_start_time OR t.session_time > l.lap_end_time)
        ) AS strays,
        list_filter(
            [
                {'reading': speed_i1, 'low': sector1_speed_min, 'high': sector1_speed_max},
                {'reading': speed_i2, 'low': sector2_speed_min, 'high': sector2_speed_max},
                {'reading': speed_fl, 'low': sector3_speed_min, 'high': sector3_speed_max}
            ],
            lambda trap: trap.reading IS NOT NULL AND trap.high IS NOT NULL
        ) AS traps
    FROM enriched_laps l
    WHERE session_name = 'Race' AND driver IS NOT NULL AND lap_number IS NOT NULL
)
SELECT race_year, event_name, driver, count(*) AS lap_rows,
    count(*) FILTER (clocks != list_sort(clocks)) AS disordered_laps,
    sum(strays)::BIGINT AS stray_samples, sum(len(traps))::BIGINT AS traps_compared,
    sum(len(list_filter(traps, lambda trap: trap.reading NOT BETWEEN trap.low AND trap.high)))::BIGINT AS traps_outside,
    list_avg(flatten(list(list_transform(traps, lambda trap: trap.reading - trap.high)))) AS avg_trap_gap
FROM checked
GROUP BY race_year, event_name, driver
