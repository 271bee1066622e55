SELECT time_bucket(INTERVAL 6 HOURS, ingested_timestamp) - to_hours(hours_back) AS window_start, count(*) AS row_count,
       count(*) FILTER (id IS NULL OR event_type IS NULL OR event_date IS NULL) AS null_key_rows,
       count(*) FILTER (coalesce(entries, 0) = 0) AS no_payload_rows,
       count(*) FILTER (ingested_timestamp > event_date + INTERVAL 168 HOURS) AS late_rows
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM event_payloads)
GROUP BY window_start
