-- Typed laps with their event's facts and their time in whole seconds.
-- uses: typed_laps, calendar
SELECT *, lap_time // 1000000 AS sec FROM typed_laps LEFT JOIN calendar USING (race_year, event_name)
