-- uses: profiles
SELECT * FROM profiles
