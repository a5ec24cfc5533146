-- uses: cleaned_plays, dim_songs
-- DuckDB measures edits in bytes, so each pair of names is first respelled with one byte per character.
WITH missed AS (
    SELECT artist, song, count(*) AS plays
    FROM cleaned_plays ANTI JOIN dim_songs ON artist = artist_name AND song = title
    WHERE artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT artist, song, song_id, artist_name, title, lower(trim(song, ' ')) AS played, lower(trim(title, ' ')) AS listed
    FROM missed JOIN dim_songs ON lower(trim(artist, ' ')) = lower(trim(artist_name, ' '))
    UNION ALL
    SELECT artist, song, song_id, artist_name, title, lower(trim(artist, ' ')), lower(trim(artist_name, ' '))
    FROM missed JOIN dim_songs ON lower(trim(song, ' ')) = lower(trim(title, ' '))
), measured AS (
    SELECT *, array_to_string(list_distinct(string_split(played || listed, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(translate(played, letters, bytes), translate(listed, letters, bytes))::INTEGER AS distance
    FROM pairs
    WHERE abs(length(played) - length(listed)) <= 2
)
SELECT artist, song, plays, song_id AS suggested_song_id, artist_name AS suggested_artist, title AS suggested_title, distance
FROM missed LEFT JOIN (FROM measured WHERE distance <= 2) USING (artist, song)
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, artist_name, title) = 1
