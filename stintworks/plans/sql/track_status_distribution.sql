-- uses: dated_laps
SELECT track_status, count(*) AS lap_count
FROM dated_laps
WHERE session_name = 'Race' AND event_date >= DATE '2021-01-01'
GROUP BY ALL
