SELECT key_columns, count(*) AS distinct_keys, sum(copies - 1)::BIGINT AS rows_dropped, max(copies) AS largest_group,
       sum(CASE WHEN filled < width THEN copies ELSE 0 END)::BIGINT AS null_key_rows
FROM (
    SELECT concat_ws(',',
               CASE WHEN grouping(id) = 0 THEN 'id' END,
               CASE WHEN grouping(country) = 0 THEN 'country' END,
               CASE WHEN grouping(event_type) = 0 THEN 'event_type' END,
               CASE WHEN grouping(event_date) = 0 THEN 'event_date' END) AS key_columns,
           4 - bit_count(grouping(id, country, event_type, event_date)) AS width,
           list_count([id::VARCHAR, country, event_type, event_date::VARCHAR]) AS filled,
           count(*) AS copies
    FROM raw_user_events
    GROUP BY CUBE (id, country, event_type, event_date)
)
WHERE width > 0
GROUP BY key_columns
