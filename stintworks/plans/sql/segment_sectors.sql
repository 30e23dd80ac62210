-- uses: sector_samples
SELECT race_year, event_name, driver, lap_number, split1_us, split2_us, sector, session_time AS session_us,
    speed, distance
FROM sector_samples
