-- uses: clean_laps
SELECT race_year, team, event_name,
    round(avg(r)::DECIMAL(30, 11), 4)::DOUBLE AS avg_degradation_correlation,
    round(avg(life)::DECIMAL(30, 11), 1)::DOUBLE AS avg_stint_duration,
    count(*) AS total_long_stints,
    round(avg(pace)::DECIMAL(30, 11), 3)::DOUBLE AS overall_avg_lap_time
FROM (
    SELECT race_year, event_name, team, driver, stint, compound, max(tyre_life) AS life, avg(sec) AS pace,
        CASE WHEN min(tyre_life) < max(tyre_life) AND min(sec) < max(sec) THEN corr(tyre_life, sec) END AS r
    FROM clean_laps
    WHERE tyre_life IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
GROUP BY ALL
