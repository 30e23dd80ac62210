-- uses: sector_samples
WITH sectors AS (
    SELECT race_year, event_name, driver, lap_number, split1_us, split2_us, checked,
        max(session_time) FILTER (sector = checked) - min(session_time) FILTER (sector = checked) AS span_us,
        min(timed_us[checked]) AS expected_us,
        coalesce(max(distance) FILTER (sector = checked) - min(distance) FILTER (sector = checked), 0) AS sector_metres,
        coalesce(max(distance) - min(distance), 0) AS lap_metres
    FROM (SELECT *, unnest([1, 2, 3])::BIGINT AS checked FROM sector_samples)
    GROUP BY ALL
)
SELECT race_year, event_name, driver, lap_number, split1_us, split2_us, checked AS sector, span_us, expected_us,
    CASE WHEN span_us IS NULL THEN 'no_samples' WHEN expected_us IS NULL THEN 'untimed'
        WHEN abs(span_us - expected_us) > 5000000 THEN 'mismatch' ELSE 'ok' END AS verdict,
    sum(sector_metres) OVER (PARTITION BY race_year, event_name, driver, lap_number, split1_us, split2_us) - lap_metres
        AS distance_excess
FROM sectors
