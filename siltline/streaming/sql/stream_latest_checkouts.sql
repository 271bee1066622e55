SELECT checkout_id, id, status, updated_at,
       count(*) OVER checkout AS rows_seen,
       min(updated_at) FILTER (status = 'paid') OVER checkout AS first_paid_at
FROM raw_checkouts
WINDOW checkout AS (PARTITION BY checkout_id)
QUALIFY row_number() OVER (
    checkout ORDER BY updated_at DESC NULLS LAST, ingested_timestamp DESC, file_name, file_row_number) = 1
