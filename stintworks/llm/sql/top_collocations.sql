WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), counts AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM (
        SELECT lang, [w1] AS words FROM places
        UNION ALL SELECT lang, [w1, w2] FROM places WHERE w2 IS NOT NULL
        UNION ALL SELECT lang, [w1, w2, w3] FROM places WHERE w3 IS NOT NULL
    )
    GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
), inner_pairs AS (
    SELECT lang, f, unnest([words[1:2], words[2:3]]) AS words FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates AS c
    WHERE NOT EXISTS (
        SELECT 1 FROM inner_pairs AS i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.f
    )
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, l.f AS l, r.f AS r,
        (1000000::HUGEINT * c.f * c.f // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM cuts AS c
    JOIN counts AS l ON l.lang = c.lang AND l.words = c.words[1:c.k]
    JOIN counts AS r ON r.lang = c.lang AND r.words = c.words[c.k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, c.k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
