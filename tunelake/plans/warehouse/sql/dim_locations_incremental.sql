-- uses: dim_locations
-- Load by load, the table grows into the full dimension.
SELECT * FROM dim_locations
