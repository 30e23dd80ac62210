WITH timed AS (
    SELECT race_year, translate(event_name, ' /', '__') AS event_dir, min(event_name) AS name FROM laps GROUP BY ALL
), sampled AS (
    SELECT DISTINCT race_year, event_dir, true AS has_samples FROM telemetry
), covered AS (
    SELECT race_year, event_dir, coalesce(name, replace(event_dir, '_', ' ')) AS event_name,
        CASE WHEN name IS NULL THEN 'telemetry_only' WHEN has_samples THEN 'both' ELSE 'laps_only' END AS coverage
    FROM timed FULL JOIN sampled USING (race_year, event_dir)
)
SELECT *, count(*) OVER (PARTITION BY race_year, coverage) AS season_total FROM covered
