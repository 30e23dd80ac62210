-- uses: standing_laps
SELECT race_year, team,
    round(avg(r)::DECIMAL(30, 11), 4)::DOUBLE AS avg_degradation_correlation,
    round(avg(life)::DECIMAL(30, 11), 1)::DOUBLE AS avg_stint_duration,
    count(*) AS total_long_stints,
    round(avg(pace)::DECIMAL(30, 11), 3)::DOUBLE AS overall_avg_lap_time
FROM (
    SELECT race_year, event_name, team, driver, stint, compound, max(tyre_life) AS life, avg(lap_time) / 1e6 AS pace,
        CASE WHEN min(tyre_life) < max(tyre_life) AND min(lap_time) < max(lap_time)
            THEN corr(tyre_life, lap_time) END AS r
    FROM standing_laps
    WHERE track_status < 4 AND compound IN ('SOFT', 'MEDIUM', 'HARD') AND tyre_life IS NOT NULL
        AND lap_time BETWEEN 60000000 AND 180000000
    GROUP BY ALL
    HAVING count(*) >= 10
)
GROUP BY ALL
