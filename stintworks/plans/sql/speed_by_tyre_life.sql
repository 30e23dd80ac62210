-- uses: enriched_laps
SELECT race_year, event_name, compound, tyre_life, count(*) AS laps_count,
    round(avg(sector1_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_s1,
    round(avg(sector2_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_s2,
    round(avg(sector3_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_s3
FROM enriched_laps
WHERE session_name = 'Race' AND tyre_life <= 30
GROUP BY ALL
HAVING count(*) > 5
