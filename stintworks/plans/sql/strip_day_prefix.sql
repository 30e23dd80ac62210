SELECT race_year, event_name, session_name, driver, lap_number,
    coalesce(
        nullif(regexp_extract(COLUMNS('^.*_time$'), '^ *0 days (\d\d:\d\d:\d\d(\.\d+)?)', 1), ''), COLUMNS('^.*_time$')
    ) AS '\0'
FROM laps
