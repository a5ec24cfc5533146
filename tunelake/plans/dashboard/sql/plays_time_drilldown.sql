-- uses: wide_streams
SELECT ['all', 'year', 'month', 'day', 'hour'][depth + 1] AS grain,
       if(depth >= 1, year("timestamp"), NULL)::INTEGER AS year,
       if(depth >= 2, month("timestamp"), NULL)::INTEGER AS month,
       if(depth >= 3, day("timestamp"), NULL)::INTEGER AS day,
       if(depth >= 4, hour("timestamp"), NULL)::INTEGER AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, sum(song_duration) AS track_seconds
FROM (SELECT unnest(range(5)) AS depth, "timestamp", user_id, song_duration FROM wide_streams)
GROUP BY ALL
