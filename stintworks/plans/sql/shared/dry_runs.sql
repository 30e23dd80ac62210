-- Stints of ten or more clean laps on one dry compound.
-- uses: clean_laps
SELECT race_year, event_name, driver, stint, compound, max(tyre_life) AS life,
    CASE WHEN min(tyre_life) < max(tyre_life) AND count(DISTINCT sec) FILTER (tyre_life IS NOT NULL) > 1
        THEN corr(tyre_life, sec) END AS r
FROM clean_laps
WHERE compound IN ('SOFT', 'MEDIUM', 'HARD')
GROUP BY ALL
HAVING count(*) >= 10
