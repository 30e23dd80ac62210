-- Laps with their eleven durations in microseconds.
SELECT COLUMNS(lambda name: NOT suffix(name, '_time')),
    CASE WHEN regexp_full_match(COLUMNS('^.*_time$'), ' *(\d{1,5} days )?\d\d:\d\d:\d\d(\.\d+)? *') THEN
        ('0' || regexp_extract(COLUMNS('^.*_time$'), '(\d+) days', 1))::BIGINT * 86400000000
        + regexp_extract(COLUMNS('^.*_time$'), '(\d\d):\d\d:\d\d', 1)::BIGINT * 3600000000
        + regexp_extract(COLUMNS('^.*_time$'), '\d\d:(\d\d):\d\d', 1)::BIGINT * 60000000
        + regexp_extract(COLUMNS('^.*_time$'), '\d\d:\d\d:(\d\d)', 1)::BIGINT * 1000000
        + rpad(regexp_extract(COLUMNS('^.*_time$'), '\.(\d{1,6})', 1), 6, '0')::BIGINT
    END AS '\0'
FROM laps
