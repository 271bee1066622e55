WITH moments AS (
    SELECT DISTINCT wave, unnest(['before', 'after']) AS moment FROM bucket_uploads
), paths AS (
    SELECT m.wave, moment, file_path,
           min(u.wave) FILTER (readable AND (u.wave < m.wave OR moment = 'after')) AS loaded_wave,
           max(u.wave) = m.wave AND moment = 'before' AS is_new,
           arg_max(modified_at, u.wave) AS modified_at
    FROM moments m LEFT JOIN seen_uploads u ON u.wave <= m.wave
    GROUP BY m.wave, moment, file_path
), counts AS (
    SELECT wave, moment,
           count(loaded_wave) AS loaded_files,
           count(file_path) FILTER (loaded_wave IS NULL AND NOT is_new) AS failed_files,
           count(file_path) FILTER (loaded_wave IS NULL AND is_new) AS pending_files,
           min(modified_at) FILTER (loaded_wave IS NULL AND is_new) AS oldest_pending,
           last(file_path ORDER BY loaded_wave, file_path) FILTER (loaded_wave IS NOT NULL) AS last_loaded_path,
           TIMESTAMP '2026-12-01' + to_hours(max(loaded_wave)) AS last_loaded_at
    FROM paths
    GROUP BY wave, moment
)
SELECT wave, moment,
       CASE WHEN pending_files > 0 THEN 'waiting' WHEN failed_files > 0 THEN 'incomplete' ELSE 'finished' END AS state,
       * EXCLUDE (wave, moment)
FROM counts
