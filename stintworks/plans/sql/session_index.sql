-- uses: past_sessions
SELECT * FROM past_sessions
