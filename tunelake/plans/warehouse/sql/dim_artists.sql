SELECT md5(name) AS artist_key, max(artist_latitude) AS latitude, max(artist_longitude) AS longitude,
       max(artist_location) AS location, name AS artist_name
FROM songs, LATERAL (SELECT translate(coalesce(artist_name, ''), '"\', '') AS name)
GROUP BY name
