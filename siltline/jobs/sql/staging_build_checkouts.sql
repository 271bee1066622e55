SELECT checkout_id, id, status, updated_at,
       context_json ->> '$.client.platform' AS client_platform,
       try_cast(
           regexp_extract(context_json ->> '$.client.build', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
           AS DECIMAL(38,0)) AS client_build,
       context_json ->> '$.shipping.address.country' AS ship_country,
       context_json ->> '$.coupons[0]' AS first_coupon,
       basket_json ->> '$[0].sku' AS first_sku,
       try_cast(
           regexp_extract(basket_json ->> '$[0].price', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
           AS DOUBLE) AS first_price,
       file_name, file_row_number
FROM checkout_payloads
WHERE basket_entries > 0 AND context_entries > 0
QUALIFY row_number() OVER (
    PARTITION BY checkout_id
    ORDER BY updated_at DESC NULLS LAST, ingested_timestamp DESC, file_name, file_row_number) = 1
