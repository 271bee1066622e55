SELECT ingested_timestamp, file_name, file_row_number, entry_key, entry_index, value_kind,
       CASE WHEN value_kind IN ('string', 'boolean') THEN text END AS text_value,
       CASE WHEN value_kind = 'number' THEN text::DOUBLE END AS number_value
FROM payload_entries
