-- How many event keys each pair of loaded files shares, in both directions.
SELECT a.file_name AS file_a, b.file_name AS file_b, a.key_count AS keys_a, b.key_count AS keys_b, count(*) AS shared
FROM file_keys a JOIN file_keys b
    ON (a.id, a.event_type, a.event_date) IS NOT DISTINCT FROM (b.id, b.event_type, b.event_date)
WHERE a.file_name != b.file_name
GROUP BY ALL
