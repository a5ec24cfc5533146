-- uses: staged_messages, dim_users, dim_artists, dim_songs
SELECT partition_id, msg_offset, ts, p.user_id, user_key, artist_key, song_id, tempo, state_name
FROM staged_messages p
LEFT JOIN dim_artists a ON a.artist_name = translate(p.artist, '"\', '')
LEFT JOIN dim_songs s ON s.artist_name = a.artist_name AND s.title = translate(p.song, '"\', '')
LEFT JOIN state_codes ON state_code = p.state
LEFT JOIN dim_users u ON u.user_id = p.user_id AND p.ts::DATE BETWEEN u.row_activation_date AND u.row_expiration_date - 1
WHERE topic = 'listen_events'
QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY row_activation_date DESC, user_key) = 1
