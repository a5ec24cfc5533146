-- uses: cleaned_plays
-- How often each artist is followed by each other in a session; the next one is null at its end.
SELECT artist, next_artist, count(*) AS moves
FROM (
    SELECT artist, lead(artist) OVER (PARTITION BY session_id ORDER BY ts, artist) AS next_artist
    FROM (SELECT DISTINCT session_id, ts, artist FROM cleaned_plays WHERE artist <> '')
    WHERE COLUMNS(*) IS NOT NULL
)
GROUP BY ALL
