-- uses: careers
SELECT * FROM careers
