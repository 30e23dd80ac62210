-- uses: sector_metrics
SELECT race_year, event_name, driver, lap_number, split1_us, split2_us, sector, sample_count,
    rpm_avg, throttle_avg, speed_avg, speed_max, speed_min, n_gear_max, n_gear_min, speed_std_dev
FROM sector_metrics
