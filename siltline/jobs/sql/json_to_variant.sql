SELECT ingested_timestamp, file_name, file_row_number,
       CASE
           WHEN event_metadata IS NULL THEN 'missing'
           WHEN payload IS NULL THEN 'invalid'
           WHEN json_type(payload) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
           WHEN json_type(payload) = 'VARCHAR' THEN 'string'
           ELSE lower(json_type(payload))
       END AS json_kind,
       entries
FROM event_payloads
