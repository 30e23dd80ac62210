-- uses: calendar, extracted_rows
SELECT race_year, dataset, count(*) AS row_count, count(DISTINCT event_name) AS event_count
FROM (
    SELECT dataset, race_year, event_name FROM extracted_rows
    UNION ALL SELECT 'events', race_year, event_name FROM calendar WHERE event_format != 'testing'
)
GROUP BY ALL
