-- Enriched race laps since 2021 that stand and were driven under racing conditions.
-- uses: wide_laps
SELECT *
FROM wide_laps
WHERE session_name = 'Race' AND NOT deleted AND event_date >= DATE '2021-01-01' AND track_status < 4
