-- uses: dated_laps
WITH judged AS (
    SELECT *,
        CASE status_policy
            WHEN 'green_only' THEN track_status = 1 WHEN 'green_or_yellow' THEN track_status IN (1, 2)
            WHEN 'below_4' THEN track_status < 4 WHEN 'green_bit' THEN track_status % 2 != 0
            ELSE track_status & 12 = 0
        END AND sec BETWEEN 60 AND CASE
            WHEN cap_policy = 'cap_180' THEN 180 WHEN cap_policy = 'cap_150' THEN 150
            WHEN event_name LIKE '%Harbour%' THEN 90 WHEN event_name LIKE '%Highland%' THEN 130 ELSE 120
        END AS kept
    FROM (
        SELECT *, unnest(['green_only', 'green_or_yellow', 'below_4', 'green_bit', 'no_stop_bits']) AS status_policy
        FROM (SELECT *, unnest(['cap_180', 'cap_150', 'by_circuit']) AS cap_policy FROM dated_laps)
    )
    WHERE session_name = 'Race' AND NOT deleted
)
SELECT race_year, event_name, status_policy, cap_policy, count(*) AS candidate_laps,
    count(*) FILTER (kept) AS kept_laps, avg(sec) FILTER (kept) AS avg_lap_seconds
FROM judged
GROUP BY ALL
