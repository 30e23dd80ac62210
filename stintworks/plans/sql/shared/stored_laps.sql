-- The rows of the warehouse's lap table.
-- uses: enriched_laps, calendar, sound_seasons
SELECT *
FROM enriched_laps LEFT JOIN calendar USING (race_year, event_name)
WHERE race_year IN (FROM sound_seasons)
