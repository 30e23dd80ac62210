-- uses: race_entries
SELECT race_year, event_name,
    CASE WHEN total_stints IN (1, 2, 3) THEN (total_stints - 1) || '-Stop' ELSE '3+-Stop' END AS stop_strategy,
    count(*) AS drivers_count,
    round(avg(final_position)::DECIMAL(30, 11), 2)::DOUBLE AS avg_final_position,
    round(avg(grid_position)::DECIMAL(30, 11), 2)::DOUBLE AS avg_grid_position,
    round(avg(grid_position - final_position)::DECIMAL(30, 11), 2)::DOUBLE AS avg_positions_gained,
    round(avg(points)::DECIMAL(30, 11), 2)::DOUBLE AS avg_points,
    count(*) FILTER (final_position <= 3) AS podium_count,
    count(*) FILTER (final_position <= 10) AS points_finish_count,
    min(final_position) AS best_finish
FROM race_entries JOIN race_results USING (race_year, event_name)
WHERE abbreviation = driver AND session_name = 'Race' AND final_position IS NOT NULL
GROUP BY ALL
