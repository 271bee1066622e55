WITH versions AS (
    SELECT * FROM raw_checkouts WHERE checkout_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY checkout_id, updated_at ORDER BY ingested_timestamp DESC, file_name, file_row_number) = 1
), changes AS (
    SELECT * FROM versions
    WINDOW checkout AS (PARTITION BY checkout_id ORDER BY updated_at)
    QUALIFY row_number() OVER checkout = 1 OR status IS DISTINCT FROM lag(status) OVER checkout
)
SELECT checkout_id, (row_number() OVER history)::INT AS version_no, status,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY checkout_id ORDER BY updated_at)
