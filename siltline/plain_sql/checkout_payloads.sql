-- The RAW checkouts with their JSON columns (null unless valid) and the sizes of those.
SELECT *,
       CASE json_type(basket_json) WHEN 'OBJECT' THEN len(json_keys(basket_json))
           WHEN 'ARRAY' THEN json_array_length(basket_json) END::INT AS basket_entries,
       CASE json_type(context_json) WHEN 'OBJECT' THEN len(json_keys(context_json))
           WHEN 'ARRAY' THEN json_array_length(context_json) END::INT AS context_entries
FROM (
    SELECT *,
        CASE WHEN json_valid(basket) THEN
            CASE WHEN len(json_keys(basket)) = list_unique(json_keys(basket)) THEN basket::JSON END
        END AS basket_json,
        CASE WHEN json_valid(context) THEN
            CASE WHEN len(json_keys(context)) = list_unique(json_keys(context)) THEN context::JSON END
        END AS context_json
    FROM raw_checkouts
)
