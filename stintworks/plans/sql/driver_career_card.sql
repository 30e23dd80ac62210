-- uses: career_cards
SELECT * FROM career_cards
