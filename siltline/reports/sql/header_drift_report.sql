WITH headers AS (
    SELECT *, first(names) OVER (PARTITION BY dataset ORDER BY file_name) AS baseline
    FROM (
        SELECT *, list_filter(header, lambda n: n IS NOT NULL) AS names,
               (SELECT count(*) FROM csv_records r WHERE r.file_name = h.file_name) AS records
        FROM csv_headers h
        WHERE dataset IS NOT NULL
    )
)
SELECT dataset, array_to_string(names, ',') AS layout, count(*) AS files, sum(records)::BIGINT AS records,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified,
       array_to_string(list_sort(list_distinct(list_filter(names, lambda n: n NOT IN baseline))), ',') AS added_columns,
       array_to_string(list_sort(list_distinct(list_filter(baseline, lambda n: n NOT IN names))), ',')
           AS missing_columns
FROM headers
GROUP BY dataset, names, baseline
