-- The distinct event keys of each loaded file, with their number.
SELECT *, count(*) OVER (PARTITION BY file_name) AS key_count
FROM (SELECT DISTINCT file_name, id, event_type, event_date FROM raw_user_events)
