WITH counts AS (
    SELECT column_name, value, count(*) AS copies,
           column_name IN ('name', 'country', 'event_type', 'file_name', 'file_checksum', 'device', 'referrer',
                           'currency', 'payment_method', 'review_note') AS is_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount)
        FROM staged_user_events))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name, sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) AS distinct_values,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_value_rows,
       first(value ORDER BY copies DESC, value) FILTER (is_text AND value IS NOT NULL) AS top_value,
       (max(length(value)) FILTER (is_text))::INT AS max_length
FROM counts
GROUP BY column_name
