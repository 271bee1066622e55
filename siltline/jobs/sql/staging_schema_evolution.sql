SELECT c[1] AS column_name, c[2] AS ordinal, c[3] AS data_type, c[2] > 19 AS added, c[4] AS non_null_rows
FROM (
    SELECT unnest([
        ('ID', 1, 'bigint', count(id)),
        ('NAME', 2, 'string', count(name)),
        ('COUNTRY', 3, 'string', count(country)),
        ('EVENT_TYPE', 4, 'string', count(event_type)),
        ('EVENT_DATE', 5, 'timestamp_ntz', count(event_date)),
        ('INGESTED_TIMESTAMP', 6, 'timestamp_ntz', count(ingested_timestamp)),
        ('FILE_NAME', 7, 'string', count(file_name)),
        ('FILE_ROW_NUMBER', 8, 'bigint', count(file_row_number)),
        ('FILE_CHECKSUM', 9, 'string', count(file_checksum)),
        ('FILE_LAST_MODIFIED', 10, 'timestamp_ntz', count(file_last_modified)),
        ('USER_ID', 11, 'decimal(38,0)', count(user_id)),
        ('SESSION_DURATION', 12, 'decimal(38,0)', count(session_duration)),
        ('DEVICE', 13, 'string', count(device)),
        ('REFERRER', 14, 'string', count(referrer)),
        ('AMOUNT', 15, 'double', count(amount)),
        ('CURRENCY', 16, 'string', count(currency)),
        ('ITEMS', 17, 'decimal(38,0)', count(items)),
        ('PAYMENT_METHOD', 18, 'string', count(payment_method)),
        ('REVIEW_NOTE', 19, 'string', count(review_note)),
        ('SOURCE_PLATFORM', 20, 'string', count(source_platform)),
        ('CAMPAIGN', 21, 'string', count(campaign))
    ]) AS c
    FROM (SELECT *, payload ->> '$.campaign' AS campaign FROM merged_events)
)
