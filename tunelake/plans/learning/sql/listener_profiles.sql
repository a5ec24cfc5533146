-- uses: cleaned_plays, dim_songs
-- Each user's mean tempo, loudness and length over their distinct, fully measured songs.
SELECT user_id, avg(tempo) AS mean_tempo, avg(loudness) AS mean_loudness, avg(duration) AS mean_duration
FROM (SELECT DISTINCT user_id, artist, song FROM cleaned_plays WHERE user_id IS NOT NULL)
JOIN dim_songs ON artist_name = artist AND title = song
WHERE isfinite(COLUMNS(['tempo', 'loudness', 'duration']))
GROUP BY user_id
