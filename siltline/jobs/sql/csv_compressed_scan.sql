SELECT file_name, file_row_number, ends_with(file_name, '.gz') AS compressed,
       fields[list_position(header, 'ID')] AS id,
       fields[list_position(header, 'NAME')] AS name,
       fields[list_position(header, 'COUNTRY')] AS country,
       fields[list_position(header, 'EVENT_TYPE')] AS event_type,
       fields[list_position(header, 'EVENT_DATE')] AS event_date,
       fields[list_position(header, 'EVENT_METADATA')] AS event_metadata
FROM csv_records
WHERE regexp_full_match(file_name, '(?s)user_activity/user_events/.*[.]csv([.]gz)?')
