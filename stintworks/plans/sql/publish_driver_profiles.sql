-- uses: profiles
SELECT *, if(race_year >= 2024, '2026-01-01T00:00:00', '2025-01-01T00:00:00') AS last_updated FROM profiles
