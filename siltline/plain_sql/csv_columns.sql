-- The columns that each file of a dataset names, with the file's place in the dataset by path.
SELECT *, list_position(header, column_name) AS place
FROM (
    SELECT *, unnest(list_distinct(header)) AS column_name
    FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY file_name) AS file_no FROM csv_headers)
    WHERE dataset IS NOT NULL
)
