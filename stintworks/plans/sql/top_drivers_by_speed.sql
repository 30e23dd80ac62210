-- uses: enriched_laps
SELECT race_year, event_name,
    row_number() OVER (PARTITION BY race_year, event_name ORDER BY avg_speed_s1 DESC, driver, team) AS speed_rank,
    driver, team, total_laps, avg_speed_s1, avg_speed_s2, avg_speed_s3
FROM (
    SELECT race_year, event_name, driver, team, count(*) AS total_laps,
        round(avg(sector1_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_s1,
        round(avg(sector2_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_s2,
        round(avg(sector3_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_s3
    FROM enriched_laps
    WHERE session_name = 'Race'
    GROUP BY ALL
)
QUALIFY speed_rank <= 5
