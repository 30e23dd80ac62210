-- uses: classed_speeds
WITH speeds AS (
    SELECT race_year, event_name, driver, sector, sector_type, avg(speed) AS v FROM classed_speeds GROUP BY ALL
), scores AS (
    SELECT *, avg(v) OVER field AS m,
        CASE WHEN stddev_samp(v) OVER field > 1e-9 THEN (v - avg(v) OVER field) / stddev_samp(v) OVER field END AS z
    FROM speeds
    WINDOW field AS (PARTITION BY race_year, event_name, sector_type)
)
SELECT driver, race_year, sector_type,
    round(avg(v)::DECIMAL(30, 11), 1)::DOUBLE AS avg_speed_kmh,
    round(avg(m)::DECIMAL(30, 11), 1)::DOUBLE AS grid_avg_speed_kmh,
    round(avg(z)::DECIMAL(30, 11), 3)::DOUBLE AS performance_z_score,
    CASE WHEN round(avg(z), 9) >= 1 THEN 'Elite' WHEN round(avg(z), 9) >= 0.3 THEN 'Above Average'
        WHEN round(avg(z), 9) >= -0.3 THEN 'Average' ELSE 'Below Average' END AS performance_rating
FROM scores
GROUP BY ALL
