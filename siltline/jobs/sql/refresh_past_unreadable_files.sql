WITH loads AS (
    SELECT * FROM seen_uploads WHERE readable QUALIFY wave = min(wave) OVER (PARTITION BY file_path)
), winners AS (
    SELECT file_name FROM landed_event_payloads
    WHERE entries > 0 AND file_name IN (SELECT upload_name FROM loads)
    QUALIFY row_number() OVER (
        PARTITION BY id, event_type, event_date
        ORDER BY wave, regexp_replace(file_name, '/[^/]*(/[^/]*)$', '\1'), file_row_number) = 1
)
SELECT file_path AS file_name,
       if(l.wave IS NULL, 'failed', 'loaded') AS status,
       l.wave AS loaded_wave,
       l.stored_as = 'gzip' AS compressed,
       nullif(first_wave, l.wave) AS first_failed_wave,
       (SELECT count(*) FROM landed_events e WHERE e.file_name = upload_name) AS raw_rows,
       (SELECT count(DISTINCT file_row_number) FROM declared_misfits m WHERE m.file_name = upload_name)
           AS rejected_rows,
       (SELECT count(*) FROM winners w WHERE w.file_name = upload_name) AS staged_rows
FROM (SELECT file_path, min(wave) AS first_wave FROM seen_uploads GROUP BY file_path)
LEFT JOIN loads l USING (file_path)
