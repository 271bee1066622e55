SELECT checkout_id, file_name, file_row_number,
       CASE WHEN json_type(basket_json) = 'ARRAY' THEN line.key::INT END AS basket_index,
       CASE WHEN json_type(basket_json) = 'OBJECT' THEN line.key END AS basket_key,
       CASE WHEN json_type(line.value, '$.sku') = 'VARCHAR' THEN line.value ->> '$.sku' END AS sku,
       CASE WHEN json_type(context_json) = 'ARRAY' THEN detail.key::INT END AS context_index,
       CASE WHEN json_type(context_json) = 'OBJECT' THEN detail.key END AS context_key
FROM checkout_payloads, json_each(basket_json) line, json_each(context_json) detail
WHERE basket_entries > 0 AND context_entries > 0
