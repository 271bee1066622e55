WITH rebuilt AS (
    SELECT * FROM event_payloads WHERE entries > 0 AND date_trunc('month', ingested_timestamp) != DATE '2026-06-01'
    QUALIFY row_number() OVER (
        PARTITION BY id, event_type, event_date ORDER BY ingested_timestamp, file_name, file_row_number) = 1
)
SELECT o.id, o.event_type, o.event_date,
       CASE WHEN n.file_name IS NULL THEN 'removed' ELSE 'replaced' END AS action,
       o.file_name AS old_file, o.file_row_number AS old_row_number,
       n.file_name AS new_file, n.file_row_number AS new_row_number, n.amount AS new_amount
FROM first_events o LEFT JOIN rebuilt n
    ON (o.id, o.event_type, o.event_date) IS NOT DISTINCT FROM (n.id, n.event_type, n.event_date)
WHERE date_trunc('month', o.ingested_timestamp) = DATE '2026-06-01'
