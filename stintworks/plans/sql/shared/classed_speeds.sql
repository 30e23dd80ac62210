-- Every sector speed of a green lap, with the class of that sector in its race.
-- uses: green_wide_laps
SELECT *,
    CASE WHEN round(avg(speed) OVER race_sector, 9) >= 200 THEN 'High Speed'
        WHEN round(avg(speed) OVER race_sector, 9) >= 150 THEN 'Medium Speed' ELSE 'Low Speed' END AS sector_type
FROM (
    SELECT race_year, event_name, driver, unnest([1, 2, 3]) AS sector,
        unnest([sector1_speed_avg, sector2_speed_avg, sector3_speed_avg]) AS speed
    FROM green_wide_laps
)
WHERE speed IS NOT NULL
WINDOW race_sector AS (PARTITION BY race_year, event_name, sector)
