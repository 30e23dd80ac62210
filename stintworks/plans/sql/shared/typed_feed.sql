-- Car samples with their clock in microseconds.
SELECT * EXCLUDE (session_time),
    CASE WHEN regexp_full_match(session_time, ' *(\d{1,5} days )?\d\d:\d\d:\d\d(\.\d+)? *') THEN
        ('0' || regexp_extract(session_time, '(\d+) days', 1))::BIGINT * 86400000000
        + regexp_extract(session_time, '(\d\d):\d\d:\d\d', 1)::BIGINT * 3600000000
        + regexp_extract(session_time, '\d\d:(\d\d):\d\d', 1)::BIGINT * 60000000
        + regexp_extract(session_time, '\d\d:\d\d:(\d\d)', 1)::BIGINT * 1000000
        + rpad(regexp_extract(session_time, '\.(\d{1,6})', 1), 6, '0')::BIGINT
    END AS session_time
FROM car_feed
