-- uses: wide_streams
SELECT state, row_number() OVER (PARTITION BY state ORDER BY plays DESC, artist_name, song_name)::INTEGER AS rank,
       artist_name, song_name, plays,
       (plays / sum(plays) OVER (PARTITION BY state))
           / (sum(plays) OVER (PARTITION BY artist_name, song_name) / sum(plays) OVER ()) AS lift
FROM (SELECT state, artist_name, song_name, count(*) AS plays FROM wide_streams GROUP BY ALL)
QUALIFY rank <= 5
