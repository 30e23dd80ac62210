-- uses: dated_laps
SELECT race_year, column_name, count(*) AS lap_count, count(*) FILTER (event_date IS NULL) AS unmatched_count,
    count(*) FILTER (fact IS NULL) AS null_count
FROM (
    SELECT race_year, event_date,
        unnest(['country', 'circuit_location', 'official_event_name', 'event_date', 'event_format']) AS column_name,
        unnest([country, circuit_location, official_event_name, event_date::VARCHAR, event_format]) AS fact
    FROM dated_laps
)
GROUP BY ALL
