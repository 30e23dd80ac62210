-- uses: stored_laps
SELECT country, count(DISTINCT event_date) AS day_count, count(DISTINCT (race_year, event_name)) AS event_count,
    count(*) AS lap_rows
FROM stored_laps
GROUP BY country
