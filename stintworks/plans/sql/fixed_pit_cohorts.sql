-- uses: race_entries, classified
SELECT race_year, event_name,
    CASE WHEN first_pit_lap <= 18 THEN 'Early Stop' WHEN first_pit_lap <= 27 THEN 'Optimal Window'
        ELSE 'Late Stop' END AS cohort,
    count(*) AS drivers_count,
    round(avg(final_position)::DECIMAL(30, 11), 2)::DOUBLE AS avg_final_position,
    round(avg(grid_position)::DECIMAL(30, 11), 2)::DOUBLE AS avg_grid_position,
    round(avg(gain)::DECIMAL(30, 11), 2)::DOUBLE AS avg_positions_gained,
    round(avg(points)::DECIMAL(30, 11), 2)::DOUBLE AS avg_points,
    round((100 * count(*) FILTER (finish_status = 'Finished') / count(*))::DECIMAL(30, 11), 1)::DOUBLE
        AS finish_rate_percent,
    round(avg(first_pit_lap)::DECIMAL(30, 11), 1)::DOUBLE AS avg_pit_lap
FROM race_entries LEFT JOIN classified USING (race_year, event_name, driver)
WHERE first_pit_lap >= 10
GROUP BY ALL
