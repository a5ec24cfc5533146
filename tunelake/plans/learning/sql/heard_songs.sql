-- uses: cleaned_plays, dim_songs
-- Who heard which catalogue song, before the last seven days and within them.
SELECT DISTINCT user_id, song_id, ts > (SELECT max(ts) - INTERVAL 7 DAY FROM listen_events) AS held_out
FROM cleaned_plays JOIN dim_songs ON artist_name = artist AND title = song
WHERE user_id IS NOT NULL AND ts IS NOT NULL
