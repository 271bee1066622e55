-- Per event key, the first stored RAW row with a non-empty payload.
SELECT * FROM event_payloads WHERE entries > 0
QUALIFY row_number() OVER (
    PARTITION BY id, event_type, event_date ORDER BY ingested_timestamp, file_name, file_row_number) = 1
