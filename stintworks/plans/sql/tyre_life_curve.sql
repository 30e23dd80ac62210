-- uses: clean_laps
SELECT *, printf('%d:%06.3f', floor(avg_lap_time_seconds / 60)::BIGINT, avg_lap_time_seconds % 60)
    AS avg_lap_time_formatted
FROM (
    SELECT event_name, country, race_year, compound, tyre_life, count(*) AS sample_size,
        round(avg(sec)::DECIMAL(30, 11), 3)::DOUBLE AS avg_lap_time_seconds,
        min(sec)::DOUBLE AS best_lap_time_seconds,
        round(stddev_samp(sec)::DECIMAL(30, 11), 3)::DOUBLE AS lap_time_std_dev
    FROM clean_laps
    WHERE tyre_life IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
)
