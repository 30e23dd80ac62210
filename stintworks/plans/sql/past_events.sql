-- uses: past_calendar
SELECT * FROM past_calendar
