-- Race laps since 2021 that were not struck out.
-- uses: dated_laps
SELECT * FROM dated_laps WHERE session_name = 'Race' AND NOT deleted AND event_date >= DATE '2021-01-01'
