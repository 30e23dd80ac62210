-- uses: dated_laps
SELECT driver, country,
    row_number() OVER (
        PARTITION BY driver, country ORDER BY event_date, race_year, event_name, lap_number, lap_time, compound, team
    ) AS preview_rank,
    race_year, event_name, circuit_location, team, lap_number, lap_time, compound, event_date
FROM dated_laps
WHERE driver IS NOT NULL AND country IS NOT NULL
QUALIFY preview_rank <= 10
