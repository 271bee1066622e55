WITH RECURSIVE reachable AS (
    SELECT file_name, key_count, file_name AS other FROM file_keys
    UNION
    SELECT file_name, key_count, file_b
    FROM reachable JOIN file_overlaps ON file_a = other
    WHERE shared >= 2 AND 4 * shared >= least(keys_a, keys_b)
)
SELECT file_name, key_count, min(other) AS group_file, count(*) AS group_size
FROM reachable
GROUP BY file_name, key_count
