-- uses: sector_metrics
SELECT race_year, event_name, driver, lap_number, split1_us, split2_us, sector, sample_count,
    speed_avg, speed_max, speed_min
FROM sector_metrics
WHERE split1_us IS NOT NULL AND split2_us IS NOT NULL
