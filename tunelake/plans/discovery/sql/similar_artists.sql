-- uses: cleaned_plays
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT session_id, artist FROM cleaned_plays WHERE session_id IS NOT NULL AND artist <> '')
)
SELECT own.artist, row_number() OVER (PARTITION BY own.artist ORDER BY count(*) DESC, other.artist)::INTEGER AS rank,
       other.artist AS neighbour, count(*) AS shared_sessions,
       count(*) / (own.sessions + other.sessions - count(*)) AS jaccard
FROM heard own JOIN heard other ON other.session_id = own.session_id AND other.artist <> own.artist
GROUP BY own.artist, own.sessions, other.artist, other.sessions
HAVING count(*) >= 2
QUALIFY rank <= 10
