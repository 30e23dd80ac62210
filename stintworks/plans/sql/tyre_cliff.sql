-- uses: clean_laps
WITH points AS (
    SELECT race_year, event_name, compound, tyre_life, list(lap_time ORDER BY lap_time)[(count(*) + 1) // 2] AS pace
    FROM clean_laps
    WHERE tyre_life IS NOT NULL AND pit_in_time IS NULL AND pit_out_time IS NULL
    GROUP BY ALL
    HAVING count(*) >= 3
), marked AS (
    SELECT *, max(tyre_life) FILTER (on_pace) OVER (PARTITION BY race_year, event_name, compound) AS last_on_pace
    FROM (
        SELECT *, 100 * pace <= 101 * min(pace) OVER (PARTITION BY race_year, event_name, compound) AS on_pace
        FROM points
    )
)
SELECT race_year, event_name, compound, count(*) AS point_count,
    first(tyre_life ORDER BY pace, tyre_life) AS best_tyre_life, min(pace) AS best_pace_us,
    min(tyre_life) FILTER (tyre_life > last_on_pace) AS cliff_tyre_life,
    first(pace ORDER BY tyre_life) FILTER (tyre_life > last_on_pace) AS cliff_pace_us
FROM marked
GROUP BY ALL
