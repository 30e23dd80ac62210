-- The sample count and the 17 metrics of every sector.
-- uses: sector_samples
WITH samples AS (
    SELECT *,
        n_gear = lag(n_gear) OVER (PARTITION BY sector_key ORDER BY session_time, n_gear NULLS FIRST) AS same_gear,
        count(*) OVER (PARTITION BY sector_key, n_gear) AS gear_votes,
        count(*) OVER (PARTITION BY sector_key, car_status) AS status_votes
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY race_year, event_name, driver, lap_number, split1_us, split2_us, sector)
            AS sector_key
        FROM sector_samples
    )
), sectors AS (
    SELECT race_year, event_name, driver, lap_number, split1_us, split2_us, sector, count(*) AS sample_count,
        avg(rpm) AS rpm_avg, avg(throttle) AS throttle_avg, avg(speed) AS speed_avg,
        max(speed) AS speed_max, min(speed) AS speed_min, max(n_gear) AS n_gear_max, min(n_gear) AS n_gear_min,
        stddev_samp(speed) AS speed_std_dev,
        first(n_gear ORDER BY gear_votes DESC, n_gear) FILTER (n_gear IS NOT NULL) AS n_gear_mode,
        first(car_status ORDER BY status_votes DESC, car_status) FILTER (car_status IS NOT NULL) AS status_mode,
        count(*) FILTER (throttle = 100) AS flat_out, count(*) FILTER (brake) AS braking,
        count(*) FILTER (throttle > 0) AS driving, count(*) FILTER (throttle = 0 AND NOT brake) AS coasting,
        100 * count(*) FILTER (drs > 0) / count(*) AS drs_percentage,
        CASE WHEN count(*) > 1 THEN count(*) - count(*) FILTER (same_gear) END AS gear_changes,
        max(distance) - min(distance) AS distance_sector,
        CASE WHEN count(*) > 1 THEN max(session_time) - min(session_time) ELSE 50000 END AS span,
        greatest(count(*) - 1, 1) AS gaps
    FROM samples
    GROUP BY ALL
)
SELECT * EXCLUDE (flat_out, braking, driving, coasting, span, gaps, drs_percentage, gear_changes, distance_sector),
    flat_out * span // gaps AS throttle_100_time, braking * span // gaps AS brake_time,
    driving * span // gaps AS throttle_time, coasting * span // gaps AS coasting_time,
    drs_percentage, gear_changes, distance_sector
FROM sectors
