-- uses: sector_metrics
SELECT race_year, event_name, driver, lap_number, split1_us, split2_us, sector, sample_count,
    throttle_100_time, brake_time, throttle_time, coasting_time, drs_percentage, gear_changes, distance_sector
FROM sector_metrics
