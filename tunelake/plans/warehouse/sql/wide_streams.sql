-- uses: fact_streams
SELECT user_key, artist_key, song_key, date_key, location_key, ts AS "timestamp",
       first_name, last_name, gender, level, user_id, current_row AS current_user_row,
       duration AS song_duration, tempo, title AS song_name,
       city, state_name AS state, l.latitude, l.longitude,
       hour, date_hour, day_of_month, day_of_week,
       a.latitude AS artist_latitude, a.longitude AS artist_longitude, a.artist_name
FROM fact_streams
JOIN dim_users USING (user_key)
JOIN dim_locations l USING (location_key)
JOIN dim_songs ON song_id = song_key
JOIN dim_artists a USING (artist_key)
JOIN dim_datetime USING (date_key)
WHERE row_activation_date < row_expiration_date
