SELECT user_id, ts::DATE AS event_day, event_id, ts, value,
       try_cast(regexp_extract(payload ->> '$.k', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS DECIMAL(38,0)) AS k
FROM (
    SELECT *,
        CASE WHEN json_valid(props) THEN
            CASE WHEN len(json_keys(props)) = list_unique(json_keys(props)) THEN props::JSON END
        END AS payload
    FROM events
    WHERE event_type = 'purchase'
)
WHERE len(json_keys(payload)) > 0 OR json_array_length(payload) > 0
QUALIFY row_number() OVER (PARTITION BY user_id, event_day ORDER BY ts, event_id, value, props) = 1
