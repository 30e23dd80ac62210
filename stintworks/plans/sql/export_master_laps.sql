-- uses: past_calendar
SELECT race_year, event_name, round_number, driver, team, lap_number, stint, compound, tyre_life, lap_time,
    sector1_time, sector2_time, sector3_time, speed_i1, speed_i2, speed_st, lap_end_time, driver_number,
    pit_out_time, pit_in_time, sector1_session_time, sector2_session_time, sector3_session_time, speed_fl,
    is_personal_best, fresh_tyre, lap_start_time, lap_start_date, track_status, lap_position, deleted, deleted_reason,
    is_filled_in, is_accurate
FROM laps JOIN past_calendar USING (race_year, event_name)
WHERE session_name = 'Race' AND race_year BETWEEN 2021 AND 2025
