-- uses: standing_laps, classified
WITH stops AS (
    SELECT race_year, event_name, driver, floor(min(lap_number) / 5)::BIGINT * 5 AS pit_window_start
    FROM standing_laps
    WHERE stint = 2 AND lap_number IS NOT NULL
    GROUP BY ALL
)
SELECT event_name, pit_window_start, 'Lap ' || pit_window_start || '-' || (pit_window_start + 4) AS pit_window,
    count(*) AS total_instances,
    round(avg(final_position)::DECIMAL(30, 11), 2)::DOUBLE AS avg_final_position,
    round(avg(points)::DECIMAL(30, 11), 2)::DOUBLE AS avg_points,
    round((100 * avg((final_position <= 3)::INT))::DECIMAL(30, 11), 1)::DOUBLE AS podium_rate_percent,
    round((100 * avg((final_position <= 10)::INT))::DECIMAL(30, 11), 1)::DOUBLE AS points_rate_percent
FROM stops JOIN classified USING (race_year, event_name, driver)
GROUP BY ALL
HAVING count(*) >= 5
