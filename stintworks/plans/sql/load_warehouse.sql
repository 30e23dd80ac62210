-- uses: stored_laps
SELECT table_name, race_year, partition_date, count(*) AS row_count, count(DISTINCT event_name) AS event_count
FROM (
    SELECT 'laps_enriched' AS table_name, race_year, event_date AS partition_date, event_name FROM stored_laps
    UNION ALL SELECT 'results', race_year, NULL, event_name FROM race_results
    UNION ALL SELECT 'weather', race_year, NULL, event_name FROM weather
    UNION ALL SELECT 'race_control', race_year, NULL, event_name FROM race_control
)
GROUP BY ALL
