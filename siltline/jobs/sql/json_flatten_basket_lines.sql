SELECT checkout_id, line.key::INT AS line_index, status, updated_at,
       line.value ->> '$.sku' AS sku,
       try_cast(
           regexp_extract(line.value ->> '$.qty', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
           AS DECIMAL(38,0)) AS qty,
       try_cast(regexp_extract(line.value ->> '$.price', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS DOUBLE) AS price
FROM checkout_payloads, json_each(CASE WHEN json_type(basket_json) = 'ARRAY' THEN basket_json END) line
QUALIFY row_number() OVER (
    PARTITION BY checkout_id, line_index
    ORDER BY updated_at DESC NULLS LAST, ingested_timestamp DESC, file_name, file_row_number) = 1
