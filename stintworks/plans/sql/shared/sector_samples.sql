-- Each sample in each sector of each version of its lap.
-- uses: lap_versions, typed_telemetry
WITH samples AS (
    SELECT *, min(session_time) OVER lap AS first_us, max(session_time) OVER lap AS last_us
    FROM typed_telemetry
    WINDOW lap AS (PARTITION BY race_year, event_dir, driver, lap_number)
)
SELECT *
FROM (SELECT *, unnest([1, 2, 3])::BIGINT AS sector FROM lap_versions)
JOIN samples USING (race_year, event_dir, driver, lap_number)
WHERE CASE sector
    WHEN 1 THEN session_time < coalesce(split1_us, last_us)
    WHEN 2 THEN session_time >= coalesce(split1_us, first_us) AND session_time < coalesce(split2_us, last_us)
    ELSE session_time >= coalesce(split2_us, first_us)
END
