-- uses: dated_laps
SELECT race_year, event_name, event_date, count(*) AS total_laps,
    (sum(count(*)) OVER (PARTITION BY race_year))::BIGINT AS season_laps
FROM dated_laps
GROUP BY race_year, event_name, event_date
