-- uses: career_cards, wet_ratings
SELECT career_cards.*, wet_weather_rating, '2026-01-01T00:00:00' AS last_updated
FROM career_cards LEFT JOIN wet_ratings USING (driver_code)
