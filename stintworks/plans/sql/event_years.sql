-- uses: dated_laps
SELECT event_name, count(DISTINCT race_year) AS years_count, count(DISTINCT country) AS countries_count,
    array_to_string(list(DISTINCT race_year ORDER BY race_year), ',') AS years
FROM dated_laps
GROUP BY event_name
