SELECT as_of, checkout_id, id, status, updated_at, file_name, file_row_number
FROM generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) moments(as_of)
JOIN raw_checkouts ON ingested_timestamp < as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, checkout_id
    ORDER BY updated_at DESC NULLS LAST, ingested_timestamp DESC, file_name, file_row_number) = 1
