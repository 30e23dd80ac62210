-- Each driver's rating in each class of sector, from speeds pooled over the season.
-- uses: classed_speeds
WITH speeds AS (
    SELECT driver, race_year, sector, sector_type, avg(speed) AS v FROM classed_speeds GROUP BY ALL
), scores AS (
    SELECT *,
        CASE WHEN stddev_samp(v) OVER field > 1e-9 THEN (v - avg(v) OVER field) / stddev_samp(v) OVER field END AS z
    FROM speeds
    WINDOW field AS (PARTITION BY race_year, sector_type)
), ratings AS (
    SELECT driver, race_year, sector_type,
        CASE WHEN round(avg(z), 9) >= 1 THEN 'Elite' WHEN round(avg(z), 9) >= 0.3 THEN 'Above Average'
            WHEN round(avg(z), 9) >= -0.3 THEN 'Average' ELSE 'Below Average' END AS rating
    FROM scores
    GROUP BY ALL
)
SELECT driver, race_year, max(rating) FILTER (sector_type = 'High Speed') AS high_speed,
    max(rating) FILTER (sector_type = 'Medium Speed') AS medium_speed,
    max(rating) FILTER (sector_type = 'Low Speed') AS low_speed
FROM ratings
GROUP BY ALL
