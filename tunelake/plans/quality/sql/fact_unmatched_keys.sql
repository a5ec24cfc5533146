-- uses: fact_streams
SELECT ts::DATE AS event_date, count(*) AS fact_rows,
       fact_rows - count(date_key) AS no_date, fact_rows - count(user_key) AS no_user,
       fact_rows - count(location_key) AS no_location, fact_rows - count(artist_key) AS no_artist,
       fact_rows - count(song_key) AS no_song,
       fact_rows - count(date_key || user_key || location_key || artist_key || song_key) AS dropped,
       dropped / fact_rows AS dropped_share
FROM fact_streams
GROUP BY event_date
