-- uses: enriched_laps
WITH speeds AS (
    SELECT race_year, event_name, sector, round(avg(speed)::DECIMAL(30, 11), 6)::DOUBLE AS avg_speed
    FROM (
        SELECT race_year, event_name, unnest([1, 2, 3])::BIGINT AS sector,
            unnest([sector1_speed_avg, sector2_speed_avg, sector3_speed_avg]) AS speed
        FROM enriched_laps
    )
    WHERE speed IS NOT NULL
    GROUP BY ALL
), seasons AS (
    SELECT race_year, list(avg_speed ORDER BY avg_speed)[(count(*) + 2) // 3] AS speed_p33,
        list(avg_speed ORDER BY avg_speed)[(2 * count(*) + 2) // 3] AS speed_p66
    FROM speeds
    GROUP BY ALL
)
SELECT *, CASE WHEN avg_speed <= speed_p33 THEN 'Low Speed' WHEN avg_speed <= speed_p66 THEN 'Medium Speed'
    ELSE 'High Speed' END AS sector_type
FROM speeds JOIN seasons USING (race_year)
