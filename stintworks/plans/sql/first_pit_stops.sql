-- uses: race_entries, classified
SELECT event_name, race_year, country, driver, team, first_pit_lap, total_stints - 1 AS total_pit_stops, total_stints,
    stint1_compound, stint2_compound,
    CASE WHEN first_pit_lap IS NULL THEN 'No Pit Stop' WHEN first_pit_lap < pit_lap_p33 THEN 'Early Stop (Undercut)'
        WHEN first_pit_lap <= pit_lap_p66 THEN 'Optimal Window' ELSE 'Late Stop (Overcut)' END AS strategy_cohort,
    circuit_avg_pit_lap, pit_lap_p33, pit_lap_p66, grid_position, final_position, gain AS positions_gained, points,
    finish_status, race_time // 1000000 AS race_time_seconds,
    printf('%d:%02d:%02d.000', race_time_seconds // 3600, race_time_seconds % 3600 // 60, race_time_seconds % 60)
        AS race_time_formatted
FROM race_entries LEFT JOIN classified USING (race_year, event_name, driver)
