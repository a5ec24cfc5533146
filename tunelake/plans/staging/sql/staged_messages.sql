-- uses: typed_messages, decoded_names
SELECT m.* REPLACE (a.repaired AS artist, s.repaired AS song),
       coalesce(a.repaired <> m.artist OR s.repaired <> m.song, false) AS was_repaired
FROM typed_messages m
LEFT JOIN decoded_names a ON a.original = m.artist
LEFT JOIN decoded_names s ON s.original = m.song
