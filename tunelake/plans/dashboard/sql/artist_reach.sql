-- uses: wide_streams
-- The distance follows from the straight line through the globe between the two places.
SELECT artist_name, count(*) AS plays, avg(km) AS mean_km, max(km) AS farthest_km,
       avg((km <= 500)::INTEGER) AS home_share
FROM (
    SELECT artist_name, radians(latitude) AS a, radians(longitude) AS b, radians(artist_latitude) AS c,
           radians(artist_longitude) AS d,
           2 * 6371 * asin(least(1, list_distance(
               [cos(a) * cos(b), cos(a) * sin(b), sin(a)], [cos(c) * cos(d), cos(c) * sin(d), sin(c)]
           ) / 2)) AS km
    FROM wide_streams
    WHERE abs(latitude) <= 90 AND abs(artist_latitude) <= 90 AND abs(longitude) <= 180 AND abs(artist_longitude) <= 180
)
GROUP BY ALL
