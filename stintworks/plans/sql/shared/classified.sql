-- Race results since 2021 with a driver and a position.
-- uses: typed_results
SELECT race_year, event_name, abbreviation AS driver, grid_position, final_position,
    grid_position - final_position AS gain, points, finish_status, race_time
FROM typed_results
WHERE session_name = 'Race' AND race_year >= 2021 AND abbreviation IS NOT NULL AND final_position IS NOT NULL
