-- uses: season_ratings
SELECT * FROM season_ratings
