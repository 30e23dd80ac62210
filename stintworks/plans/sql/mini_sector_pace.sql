WITH samples AS (
    SELECT race_year, event_dir, driver, lap_number, relative_distance AS place,
        ('0' || regexp_extract(lap_elapsed, '(\d+) days', 1))::BIGINT * 86400000000
        + regexp_extract(lap_elapsed, '(\d\d):\d\d:\d\d', 1)::BIGINT * 3600000000
        + regexp_extract(lap_elapsed, '\d\d:(\d\d):\d\d', 1)::BIGINT * 60000000
        + regexp_extract(lap_elapsed, '\d\d:\d\d:(\d\d)', 1)::BIGINT * 1000000
        + rpad(regexp_extract(lap_elapsed, '\.(\d{1,6})', 1), 6, '0')::BIGINT AS elapsed
    FROM telemetry
    WHERE lap_number IS NOT NULL AND isfinite(relative_distance)
        AND regexp_full_match(lap_elapsed, ' *(\d{1,5} days )?\d\d:\d\d:\d\d(\.\d+)? *')
), steps AS (
    SELECT *, row_number() OVER lap AS step, lag(place) OVER lap AS from_place, lag(elapsed) OVER lap AS from_elapsed
    FROM samples
    WINDOW lap AS (PARTITION BY race_year, event_dir, driver, lap_number ORDER BY elapsed, place)
), marks AS (
    SELECT race_year, event_dir, driver, lap_number, mark,
        if(
            place = mark / 20,
            elapsed,
            from_elapsed + (elapsed - from_elapsed) * ((mark / 20 - from_place) / (place - from_place))
        ) AS passed
    FROM steps JOIN range(21) AS marks(mark) ON place >= mark / 20
    QUALIFY step = min(step) OVER (PARTITION BY race_year, event_dir, driver, lap_number, mark)
), paces AS (
    SELECT race_year, event_dir, driver, b.mark AS mini_sector, count(*) AS lap_count,
        min((b.passed - a.passed) / 1000000) AS best_seconds, median((b.passed - a.passed) / 1000000) AS median_seconds
    FROM marks a JOIN marks b USING (race_year, event_dir, driver, lap_number)
    WHERE b.mark = a.mark + 1 AND b.passed - a.passed IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    median_seconds / nullif(min(median_seconds) OVER (PARTITION BY race_year, event_dir, mini_sector), 0) AS pace_ratio
FROM paces
