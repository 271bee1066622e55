-- The overwritten bucket in the shape of the other one, so that every definition applies to it.
-- Each upload that a run gets to see becomes a file, with its id as the last folder of its path.
seen_uploads AS MATERIALIZED (
    SELECT *, regexp_replace(file_path, '/([^/]*)$', '/' || upload_id || '/\1') AS upload_name,
           stored_as != 'gzip_cut' AS readable
    FROM bucket_uploads
    WHERE regexp_full_match(file_path, '(?s)user_activity/user_events/.*[.]csv')
    QUALIFY row_number() OVER (PARTITION BY file_path, wave ORDER BY modified_at DESC, upload_id DESC) = 1
),
landing_files AS (SELECT upload_id AS file_id, upload_name AS file_path, modified_at, wave FROM seen_uploads),
landing_lines AS (SELECT upload_id AS file_id, line_no, line_text FROM upload_lines)
