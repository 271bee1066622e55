-- The stored RAW events with their payload (null unless valid), its size and its fields.
SELECT *,
       CASE json_type(payload)
           WHEN 'OBJECT' THEN len(json_keys(payload))
           WHEN 'ARRAY' THEN json_array_length(payload)
       END::INT AS entries,
       try_cast(
           regexp_extract(payload ->> '$.user_id', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
           AS DECIMAL(38,0)) AS user_id,
       try_cast(
           regexp_extract(payload ->> '$.session_duration', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
           AS DECIMAL(38,0)) AS session_duration,
       payload ->> '$.device' AS device,
       payload ->> '$.referrer' AS referrer,
       try_cast(regexp_extract(payload ->> '$.amount', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS DOUBLE) AS amount,
       payload ->> '$.currency' AS currency,
       try_cast(
           regexp_extract(payload ->> '$.items', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
           AS DECIMAL(38,0)) AS items,
       payload ->> '$.payment_method' AS payment_method
FROM (
    SELECT *,
        CASE WHEN json_valid(event_metadata) THEN
            CASE
                WHEN len(json_keys(event_metadata)) = list_unique(json_keys(event_metadata)) THEN event_metadata::JSON
            END
        END AS payload
    FROM raw_user_events
)
