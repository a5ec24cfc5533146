-- Keys join their parts with '-' and spell null as '_dbt_utils_surrogate_key_null_'.
SELECT md5(array_to_string([
           coalesce(part, '_dbt_utils_surrogate_key_null_')
           FOR part IN [city, known.state_name, lat::VARCHAR, lon::VARCHAR]
       ], '-')) AS location_key,
       city, ifnull(known.state_code, 'NA') AS state_code, ifnull(known.state_name, 'NA') AS state_name,
       lat AS latitude, lon AS longitude, max(processed_time) AS processed_time
FROM listen_events LEFT JOIN state_codes known ON state = known.state_code
GROUP BY ALL
