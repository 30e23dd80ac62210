-- uses: exported_samples as telemetry, sector_metrics
WITH versions AS (
    SELECT race_year, event_name, driver, lap_number,
        sector1_session_time AS split1_us, sector2_session_time AS split2_us, sector, count(*) AS lap_rows
    FROM typed_laps, range(1, 4) AS sectors(sector)
    WHERE session_name = 'Race'
    GROUP BY ALL
)
SELECT v.*, m.* EXCLUDE (race_year, event_name, driver, lap_number, split1_us, split2_us, sector, sample_count)
FROM versions v
LEFT JOIN sector_metrics m
    ON v.race_year = m.race_year AND v.event_name = m.event_name AND v.driver = m.driver
    AND v.lap_number = m.lap_number AND v.sector = m.sector
    AND v.split1_us IS NOT DISTINCT FROM m.split1_us AND v.split2_us IS NOT DISTINCT FROM m.split2_us
