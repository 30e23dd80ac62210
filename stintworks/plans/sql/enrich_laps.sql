-- uses: enriched_laps
SELECT * FROM enriched_laps
