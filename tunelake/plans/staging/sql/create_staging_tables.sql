WITH declared AS (
    SELECT 'listen_events' AS table_name, *, row_number() OVER () AS place FROM (DESCRIBE listen_events)
    UNION ALL SELECT 'page_view_events', *, row_number() OVER () FROM (DESCRIBE page_view_events)
    UNION ALL SELECT 'auth_events', *, row_number() OVER () FROM (DESCRIBE auth_events)
), counted AS (
    SELECT 'listen_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM listen_events
    UNION ALL BY NAME
    SELECT 'page_view_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM page_view_events
    UNION ALL BY NAME
    SELECT 'auth_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM auth_events
)
SELECT table_name, column_name, place::INTEGER AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       row_count, row_count - filled AS null_count
FROM counted UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
JOIN declared USING (table_name, column_name)
