-- uses: lap_versions, sector_samples
WITH checked AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM telemetry t WHERE t.race_year = v.race_year AND t.event_dir = v.event_dir) THEN 'event'
        WHEN NOT EXISTS (
            FROM telemetry t WHERE t.race_year = v.race_year AND t.event_dir = v.event_dir AND t.driver = v.driver
        ) THEN 'driver'
        WHEN NOT EXISTS (
            FROM telemetry t
            WHERE t.race_year = v.race_year AND t.event_dir = v.event_dir AND t.driver = v.driver
                AND t.lap_number = v.lap_number
        ) THEN 'lap'
        WHEN NOT EXISTS (
            FROM sector_samples s
            WHERE s.race_year = v.race_year AND s.event_name = v.event_name AND s.driver = v.driver
                AND s.lap_number = v.lap_number AND s.sector = v.sector
                AND s.split1_us IS NOT DISTINCT FROM v.split1_us AND s.split2_us IS NOT DISTINCT FROM v.split2_us
        ) THEN 'sector'
    END AS gap_level
    FROM (SELECT *, unnest([1, 2, 3])::BIGINT AS sector FROM lap_versions) v
)
SELECT DISTINCT gap_level, race_year, event_name,
    CASE WHEN gap_level != 'event' THEN driver END AS driver,
    CASE WHEN gap_level IN ('lap', 'sector') THEN lap_number END AS lap_number,
    CASE WHEN gap_level = 'sector' THEN sector END AS sector
FROM checked
WHERE gap_level IS NOT NULL
