-- uses: object_messages
-- Every message's fields with their declared types, before the text repair.
WITH fields AS (
    SELECT topic, partition_id, msg_offset, broker_ts, field.key,
           CASE WHEN field.type NOT IN ('OBJECT', 'ARRAY') THEN field.value ->> '$' END AS text
    FROM object_messages LEFT JOIN LATERAL json_each(body) AS field ON true
), readings AS (
    SELECT topic, partition_id, msg_offset, broker_ts,
           map(list(coalesce(key, '')), list({
               t: text,
               i: CASE WHEN regexp_full_match(text, '-?\d+') THEN try_cast(text AS BIGINT) END,
               d: CASE WHEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(text AS DOUBLE) END
           })) AS f
    FROM fields
    GROUP BY ALL
)
SELECT topic, partition_id, msg_offset, broker_ts,
       CASE WHEN f['ts'].i BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(f['ts'].i) END AS ts,
       coalesce(f['sessionId'].i, f['sessionid'].i) AS session_id,
       f['level'].t AS level,
       try_cast(f['itemInSession'].i AS INTEGER) AS item_in_session,
       f['city'].t AS city, f['state'].t AS state, f['lon'].d AS lon, f['lat'].d AS lat,
       f['userId'].i AS user_id, f['lastName'].t AS last_name, f['firstName'].t AS first_name,
       f['gender'].t AS gender, f['registration'].i AS registration,
       CASE WHEN topic <> 'auth_events' THEN f['artist'].t END AS artist,
       CASE WHEN topic <> 'auth_events' THEN f['song'].t END AS song
FROM readings
