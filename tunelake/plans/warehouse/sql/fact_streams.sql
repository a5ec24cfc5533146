-- uses: cleaned_plays, dim_datetime, dim_users, dim_locations, dim_artists, dim_songs
SELECT d.date_key, u.user_key, l.location_key, a.artist_key, s.song_id AS song_key, p.ts
FROM cleaned_plays p
LEFT JOIN dim_artists a ON a.artist_name = p.artist
LEFT JOIN dim_songs s ON s.artist_name = p.artist AND s.title = p.song
LEFT JOIN dim_locations l ON l.city = p.city AND l.state_code = p.state AND l.latitude = p.lat AND l.longitude = p.lon
LEFT JOIN dim_users u ON u.user_id = p.user_id AND p.ts::DATE BETWEEN u.row_activation_date AND u.row_expiration_date - 1
LEFT JOIN dim_datetime d ON d.date_key = strftime(p.ts, '%Y%m%d%H')
