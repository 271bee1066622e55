SELECT DISTINCT ingested_timestamp, file_name, file_row_number, entry_key AS field_name, value_kind,
       CASE WHEN value_kind = 'string' THEN text END AS text_value
FROM payload_entries
WHERE entry_key IN ('user_id', 'session_duration', 'items', 'amount') AND value_kind != 'null'
  AND NOT (regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND CASE entry_key
      WHEN 'amount' THEN coalesce(isfinite(try_cast(text AS DOUBLE)), false)
      ELSE try_cast(text AS DECIMAL(38,0)) IS NOT NULL
  END)
