SELECT file_name, file_row_number, id, name, country, event_type, event_date, source_platform
FROM landed_events
WHERE file_name NOT IN (SELECT file_path FROM landing_files JOIN load_attempts USING (file_id) WHERE status = 'loaded')
