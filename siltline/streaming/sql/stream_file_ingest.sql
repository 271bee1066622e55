SELECT file_name, file_row_number, id, name, country, event_type, event_date, source_platform, app_build
FROM landed_events
