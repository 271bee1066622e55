-- The records accepted under the inferred types, with the columns that their STAGING rules use.
WITH misfits AS (
    SELECT by_wave, file_name, file_row_number
    FROM csv_cells JOIN evolved_columns USING (dataset, column_name)
    WHERE NOT (split_part(data_type, '(', 1) IN families
            AND coalesce(whole_digits + try_cast(regexp_extract(data_type, ',([0-9]+)', 1) AS INT) <= 38, true))
), named AS (
    SELECT unnest([true, false]) AS by_wave, dataset, wave, file_name, file_row_number,
           fields[list_position(header, 'ID')] AS id,
           fields[list_position(header, 'CHECKOUT_ID')] AS checkout_id,
           fields[list_position(header, 'COUNTRY')] AS country,
           fields[list_position(header, 'EVENT_TYPE')] AS event_type,
           fields[list_position(header, 'EVENT_DATE')] AS event_date,
           fields[list_position(header, 'EVENT_METADATA')] AS event_metadata,
           fields[list_position(header, 'STATUS')] AS status,
           fields[list_position(header, 'TIER')] AS tier,
           fields[list_position(header, 'UPDATED_AT')] AS updated_at,
           fields[list_position(header, 'BASKET')] AS basket
    FROM csv_records
    WHERE dataset IS NOT NULL
)
SELECT *,
       CASE dataset
           WHEN 'user_events' THEN [id, event_type, event_date]
           WHEN 'checkouts' THEN [checkout_id]
           ELSE [id]
       END AS key,
       dataset = 'user_profiles' OR regexp_matches(
           CASE dataset WHEN 'checkouts' THEN basket ELSE event_metadata END, '^\s*[\[{]\s*[^\]}\s]') AS competes
FROM named ANTI JOIN misfits USING (by_wave, file_name, file_row_number)
