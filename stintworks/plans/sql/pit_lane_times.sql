-- uses: typed_laps
WITH merged AS (
    SELECT race_year, event_name, driver, lap_number, min(pit_in_time) AS pit_in, min(pit_out_time) AS pit_out,
        min(compound) AS tyres, min(tyre_life) AS life, min(lap_position) AS place
    FROM typed_laps
    WHERE session_name = 'Race'
    GROUP BY ALL
)
SELECT race_year, event_name, driver, a.lap_number AS in_lap, b.pit_out - a.pit_in AS lane_us,
    a.tyres AS compound_before, a.life AS tyre_life_before, b.tyres AS compound_after, b.place - a.place AS places_lost
FROM merged a JOIN merged b USING (race_year, event_name, driver)
WHERE b.lap_number = a.lap_number + 1 AND b.pit_out > a.pit_in
