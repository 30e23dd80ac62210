-- uses: dry_lap_readings
SELECT event_name, race_year, team, compound, count(*) AS sample_size,
    round(avg(track_temp)::DECIMAL(30, 11), 1)::DOUBLE AS baseline_track_temp,
    round(avg(sec)::DECIMAL(30, 11), 3)::DOUBLE AS baseline_lap_seconds,
    round(corr(track_temp, sec)::DECIMAL(30, 11), 4)::DOUBLE AS temp_sensitivity_correlation,
    round((covar_pop(track_temp, sec) / var_samp(track_temp))::DECIMAL(30, 11), 4)::DOUBLE
        AS impact_seconds_per_degree_celsius,
    round((10 * covar_pop(track_temp, sec) / var_samp(track_temp))::DECIMAL(30, 11), 3)::DOUBLE
        AS estimated_impact_plus_10_degrees
FROM dry_lap_readings
GROUP BY ALL
HAVING count(*) > 30 AND min(track_temp) < max(track_temp) AND min(sec) < max(sec)
    AND round(abs(corr(track_temp, sec)), 9) > 0.1
