-- Each driver's career as the race laps tell it.
-- uses: enriched_laps
SELECT driver, count(DISTINCT event_name) AS races_participated, count(*) FILTER (lap_position = 1) AS race_wins,
    round(avg(sector1_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS avg_speed_all_circuits,
    round(stddev_samp(sector1_speed_avg)::DECIMAL(30, 11), 2)::DOUBLE AS speed_consistency,
    first(event_name ORDER BY circuit_speed DESC NULLS LAST, event_name) AS best_circuit
FROM (
    SELECT *, round(avg(sector1_speed_avg) OVER (PARTITION BY driver, event_name), 9) AS circuit_speed
    FROM enriched_laps
    WHERE session_name = 'Race' AND driver IS NOT NULL
)
GROUP BY driver
