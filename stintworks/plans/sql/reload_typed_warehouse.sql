-- uses: stored_laps, typed_results, typed_weather
SELECT table_name, column_name, 'bigint' AS stored_type, count(*) AS row_count, count(micros) AS filled_count,
    min(micros) AS min_us, max(micros) AS max_us
FROM (
    SELECT 'laps_enriched' AS table_name, column_name, micros
    FROM stored_laps UNPIVOT INCLUDE NULLS (micros FOR column_name IN (COLUMNS('_time$')))
    UNION ALL SELECT 'results', 'race_time', race_time FROM typed_results
    UNION ALL SELECT 'weather', 'session_time', session_time FROM typed_weather
)
GROUP BY ALL
