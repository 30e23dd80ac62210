-- Results with the race time in microseconds.
SELECT * EXCLUDE (race_time),
    CASE WHEN regexp_full_match(race_time, ' *(\d{1,5} days )?\d\d:\d\d:\d\d(\.\d+)? *') THEN
        ('0' || regexp_extract(race_time, '(\d+) days', 1))::BIGINT * 86400000000
        + regexp_extract(race_time, '(\d\d):\d\d:\d\d', 1)::BIGINT * 3600000000
        + regexp_extract(race_time, '\d\d:(\d\d):\d\d', 1)::BIGINT * 60000000
        + regexp_extract(race_time, '\d\d:\d\d:(\d\d)', 1)::BIGINT * 1000000
        + rpad(regexp_extract(race_time, '\.(\d{1,6})', 1), 6, '0')::BIGINT
    END AS race_time
FROM race_results
