-- uses: dry_lap_readings
SELECT compound, temp_bucket, temp_bucket || '-' || (temp_bucket + 2) || '°C' AS temp_range, count(*) AS total_laps,
    round(avg(sec)::DECIMAL(30, 11), 3)::DOUBLE AS avg_lap_seconds,
    round(stddev_samp(sec)::DECIMAL(30, 11), 3)::DOUBLE AS lap_time_std_dev,
    min(sec)::DOUBLE AS best_lap_seconds
FROM (SELECT *, floor(track_temp / 2)::BIGINT * 2 AS temp_bucket FROM dry_lap_readings)
GROUP BY ALL
HAVING count(*) >= 10
