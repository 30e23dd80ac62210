-- uses: green_wide_laps
WITH clean AS (
    SELECT * FROM green_wide_laps WHERE sec BETWEEN 60 AND 180
), runs AS (
    SELECT race_year, event_name, driver, stint, max(tyre_life) - min(tyre_life) + 1 AS stint_length,
        avg(sec) AS stint_avg_time, min(sec) AS stint_best_time, stddev_samp(sec) AS stint_consistency
    FROM clean
    GROUP BY race_year, event_name, driver, stint, team, compound
    HAVING count(*) >= 5
)
SELECT event_name, event_date, race_year, country, circuit_location, session_name, driver, driver_number, team, stint,
    compound, tyre_life, fresh_tyre, lap_number, lap_time, sec AS lap_time_seconds, is_personal_best, deleted,
    deleted_reason, lap_position, sector1_speed_avg, sector2_speed_avg, sector3_speed_avg, track_status,
    round(((sec - stint_best_time) / stint_best_time * 100)::DECIMAL(30, 11), 3)::DOUBLE AS degradation_percent,
    stint_length, stint_avg_time, stint_best_time, stint_consistency,
    printf('%d:%02d.000', sec // 60, sec % 60) AS lap_time_formatted
FROM clean JOIN runs USING (race_year, event_name, driver, stint)
