WITH RECURSIVE named AS (
    SELECT DISTINCT song_id, nullif(lower(trim(translate(COLUMNS(['artist_name', 'title']), '"\', ''), ' ')), '')
    FROM songs
), reach(song_id, other) AS (
    SELECT song_id, song_id FROM named
    UNION
    SELECT reach.song_id, twin.song_id
    FROM reach
    JOIN named own ON own.song_id = reach.other
    JOIN named twin ON twin.artist_name = own.artist_name AND twin.title = own.title
)
SELECT song_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY song_id
