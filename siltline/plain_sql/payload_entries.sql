-- The top-level entries of the stored RAW events' payloads.
SELECT ingested_timestamp, file_name, file_row_number,
       CASE WHEN json_type(payload) = 'OBJECT' THEN e.key END AS entry_key,
       CASE WHEN json_type(payload) = 'ARRAY' THEN e.key::INT END AS entry_index,
       CASE
           WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
           WHEN e.type = 'VARCHAR' THEN 'string'
           ELSE lower(e.type)
       END AS value_kind,
       e.value ->> '$' AS text
FROM event_payloads, json_each(payload) e
WHERE entries > 0
