-- uses: race_entries, classified
SELECT race_year, event_name,
    CASE WHEN first_pit_lap < middle THEN 'Undercut (Early)' ELSE 'Overcut (Late)' END AS strategy_type,
    count(*) AS sample_size,
    round(avg(gain)::DECIMAL(30, 11), 2)::DOUBLE AS avg_positions_gained,
    round((100 * count(*) FILTER (gain > 0) / count(*))::DECIMAL(30, 11), 1)::DOUBLE AS success_rate_percent,
    max(gain) AS max_positions_gained, min(gain) AS max_positions_lost
FROM (
    SELECT *, quantile_cont(first_pit_lap, 0.5) OVER (PARTITION BY race_year, event_name) AS middle
    FROM race_entries JOIN classified USING (race_year, event_name, driver)
    WHERE first_pit_lap IS NOT NULL
)
GROUP BY ALL
