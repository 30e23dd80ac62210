-- uses: wet_ratings
SELECT * FROM wet_ratings
