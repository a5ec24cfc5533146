-- uses: object_messages
SELECT topic, key AS json_key,
       key IN ('ts', 'sessionId', 'level', 'itemInSession', 'city', 'zip', 'state', 'userAgent', 'lon', 'lat',
               'userId', 'lastName', 'firstName', 'gender', 'registration')
           OR (topic <> 'auth_events' AND key IN ('artist', 'song', 'duration', 'auth'))
           OR (topic = 'page_view_events' AND key IN ('page', 'method', 'status'))
           OR (topic = 'auth_events' AND key = 'success') AS declared,
       count(*) AS messages,
       count(*) FILTER (type = 'NULL') AS null_values,
       count(*) FILTER (type = 'VARCHAR') AS string_values,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
       count(*) FILTER (type = 'BOOLEAN') AS boolean_values,
       count(*) FILTER (type IN ('ARRAY', 'OBJECT')) AS nested_values
FROM (
    SELECT topic, field.key, arg_max(field.type, field.id) AS type
    FROM object_messages, json_each(body) AS field
    GROUP BY topic, partition_id, msg_offset, field.key
)
GROUP BY topic, key
