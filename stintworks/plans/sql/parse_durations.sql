SELECT race_year, event_dir, driver, lap_number, session_time, lap_elapsed,
    CASE WHEN regexp_full_match(session_time, ' *(\d{1,5} days )?\d\d:\d\d:\d\d(\.\d+)? *') THEN
        ('0' || regexp_extract(session_time, '(\d+) days', 1))::BIGINT * 86400000000
        + regexp_extract(session_time, '(\d\d):\d\d:\d\d', 1)::BIGINT * 3600000000
        + regexp_extract(session_time, '\d\d:(\d\d):\d\d', 1)::BIGINT * 60000000
        + regexp_extract(session_time, '\d\d:\d\d:(\d\d)', 1)::BIGINT * 1000000
        + rpad(regexp_extract(session_time, '\.(\d{1,6})', 1), 6, '0')::BIGINT
    END AS session_us,
    CASE WHEN regexp_full_match(lap_elapsed, ' *(\d{1,5} days )?\d\d:\d\d:\d\d(\.\d+)? *') THEN
        ('0' || regexp_extract(lap_elapsed, '(\d+) days', 1))::BIGINT * 86400000000
        + regexp_extract(lap_elapsed, '(\d\d):\d\d:\d\d', 1)::BIGINT * 3600000000
        + regexp_extract(lap_elapsed, '\d\d:(\d\d):\d\d', 1)::BIGINT * 60000000
        + regexp_extract(lap_elapsed, '\d\d:\d\d:(\d\d)', 1)::BIGINT * 1000000
        + rpad(regexp_extract(lap_elapsed, '\.(\d{1,6})', 1), 6, '0')::BIGINT
    END AS lap_elapsed_us
FROM telemetry
