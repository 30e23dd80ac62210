-- Standing laps under racing conditions with a plausible time.
-- uses: standing_laps
SELECT * FROM standing_laps WHERE track_status < 4 AND sec BETWEEN 60 AND 180
