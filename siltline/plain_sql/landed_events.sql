-- The RAW rows that the event files give.
SELECT file_name, file_row_number, wave, modified_at,
       fields[list_position(header, 'ID')]::BIGINT AS id,
       fields[list_position(header, 'NAME')] AS name,
       fields[list_position(header, 'COUNTRY')] AS country,
       fields[list_position(header, 'EVENT_TYPE')] AS event_type,
       fields[list_position(header, 'EVENT_DATE')]::TIMESTAMP AS event_date,
       fields[list_position(header, 'EVENT_METADATA')] AS event_metadata,
       fields[list_position(header, 'SOURCE_PLATFORM')] AS source_platform,
       fields[list_position(header, 'APP_BUILD')] AS app_build
FROM accepted_records
WHERE dataset = 'user_events'
