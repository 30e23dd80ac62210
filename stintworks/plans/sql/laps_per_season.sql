SELECT race_year, count(*) AS total_laps FROM laps GROUP BY race_year
