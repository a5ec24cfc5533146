-- uses: fact_streams
-- Load by load, the table grows into the full fact table.
SELECT * FROM fact_streams
