-- uses: clean_laps
SELECT event_name, country, race_year, compound, count(DISTINCT stint || ' ' || driver) AS total_stints,
    round(avg(sec)::DECIMAL(30, 11), 3)::DOUBLE AS avg_lap_time_seconds,
    round(avg(loss)::DECIMAL(30, 11), 3)::DOUBLE AS avg_degradation_percent,
    round(avg(tyre_life)::DECIMAL(30, 11), 1)::DOUBLE AS avg_tyre_life,
    max(tyre_life) AS max_tyre_life,
    round(stddev_samp(loss)::DECIMAL(30, 11), 3)::DOUBLE AS degradation_std_dev
FROM (
    SELECT *, (sec / min(sec) OVER (PARTITION BY race_year, event_name, driver, stint) - 1) * 100 AS loss
    FROM clean_laps
)
GROUP BY ALL
