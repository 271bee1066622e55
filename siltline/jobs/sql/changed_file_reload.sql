WITH loads AS (
    SELECT upload_name, file_path
    FROM seen_uploads
    LEFT JOIN (
        SELECT upload_id, string_agg(line_text || chr(10), '' ORDER BY line_no) AS text FROM upload_lines GROUP BY ALL)
        USING (upload_id)
    WHERE readable
    QUALIFY coalesce(text, '') IS DISTINCT FROM lag(coalesce(text, '')) OVER (PARTITION BY file_path ORDER BY wave)
), deliveries AS (
    SELECT *, count(*) OVER (PARTITION BY id, event_type, event_date) AS raw_rows
    FROM landed_event_payloads JOIN loads ON file_name = upload_name
)
SELECT id, name, country, event_type, event_date, source_platform,
       user_id, session_duration, device, referrer, amount, currency, items, payment_method,
       file_path AS file_name, file_row_number, modified_at AS file_last_modified, wave, raw_rows
FROM deliveries
WHERE entries > 0
QUALIFY row_number() OVER (PARTITION BY id, event_type, event_date ORDER BY wave DESC, file_path, file_row_number) = 1
