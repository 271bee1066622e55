-- The values that do not fit their column's declared type.
SELECT dataset, file_name, file_row_number, column_name, value
FROM csv_cells JOIN (VALUES
    ('user_events', 'ID', 'bigint'), ('user_events', 'EVENT_DATE', 'timestamp_ntz'),
    ('user_events', 'EVENT_METADATA', 'variant'),
    ('checkouts', 'CHECKOUT_ID', 'bigint'), ('checkouts', 'ID', 'bigint'), ('checkouts', 'UPDATED_AT', 'timestamp_ntz'),
    ('checkouts', 'BASKET', 'variant'), ('checkouts', 'CONTEXT', 'variant'),
    ('user_profiles', 'ID', 'bigint'), ('user_profiles', 'BALANCE', 'decimal(38,2)'),
    ('user_profiles', 'RISK_SCORE', 'double'), ('user_profiles', 'NEWSLETTER', 'boolean'),
    ('user_profiles', 'BORN_ON', 'date'), ('user_profiles', 'UPDATED_AT', 'timestamp_ntz'),
    ('user_profiles', 'PREFERENCES', 'variant')
) declared(dataset, column_name, data_type) USING (dataset, column_name)
WHERE NOT (split_part(data_type, '(', 1) IN families
            AND coalesce(whole_digits + try_cast(regexp_extract(data_type, ',([0-9]+)', 1) AS INT) <= 38, true))
