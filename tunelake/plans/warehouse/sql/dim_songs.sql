SELECT min(song_id) AS song_id,
       translate(coalesce(COLUMNS(['artist_name', 'title']), ''), '"\', ''),
       max(COLUMNS(['duration', 'key', 'key_confidence', 'loudness', 'song_hotness', 'tempo', 'year']))
FROM (SELECT * RENAME (song_hotttnesss AS song_hotness) FROM songs)
GROUP BY ALL
