-- uses: sector_metrics
SELECT race_year, event_name, driver, lap_number, split1_us, split2_us, sector, sample_count, n_gear_mode, status_mode
FROM sector_metrics
