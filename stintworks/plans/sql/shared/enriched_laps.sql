-- Every lap with the metrics of its three sectors.
-- uses: typed_laps, sector_metrics
WITH versions AS (
    SELECT race_year, event_name, driver, lap_number, split1_us, split2_us,
        max(COLUMNS('^.*_(?:avg|max|min|dev|mode|time|percentage|changes|sector)$')) FILTER (sector = 1)
            AS 'sector1_\0',
        max(COLUMNS('^.*_(?:avg|max|min|dev|mode|time|percentage|changes|sector)$')) FILTER (sector = 2)
            AS 'sector2_\0',
        max(COLUMNS('^.*_(?:avg|max|min|dev|mode|time|percentage|changes|sector)$')) FILTER (sector = 3)
            AS 'sector3_\0'
    FROM sector_metrics
    GROUP BY race_year, event_name, driver, lap_number, split1_us, split2_us
)
SELECT lap_end_time, l.driver, driver_number, lap_time, l.lap_number, stint, pit_out_time, pit_in_time,
    sector1_time, sector2_time, sector3_time, sector1_session_time, sector2_session_time, sector3_session_time,
    speed_i1, speed_i2, speed_fl, speed_st, is_personal_best, compound, tyre_life, fresh_tyre, team,
    lap_start_time, lap_start_date, track_status, lap_position, deleted, deleted_reason, is_filled_in, is_accurate,
    l.race_year, l.event_name, session_name,
    v.* EXCLUDE (race_year, event_name, driver, lap_number, split1_us, split2_us)
FROM typed_laps l
LEFT JOIN versions v
    ON l.session_name = 'Race' AND l.race_year = v.race_year AND l.event_name = v.event_name
    AND l.driver = v.driver AND l.lap_number = v.lap_number
    AND l.sector1_session_time IS NOT DISTINCT FROM v.split1_us
    AND l.sector2_session_time IS NOT DISTINCT FROM v.split2_us
