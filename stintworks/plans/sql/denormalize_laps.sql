-- uses: stored_laps
SELECT * FROM stored_laps
