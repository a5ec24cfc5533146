-- The plays without double quotes and backslashes in their names.
SELECT * REPLACE (translate(artist, '"\', '') AS artist, translate(song, '"\', '') AS song) FROM listen_events
