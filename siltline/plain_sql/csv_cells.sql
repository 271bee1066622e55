-- Every non-null bound value of the datasets, with the type families that it fits.
SELECT *,
       list_filter([
           'string',
           CASE WHEN lower(value) IN ('true', 'false') THEN 'boolean' END,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL THEN 'bigint' END,
           CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN 'decimal' END,
           CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'double' END,
           CASE
               WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_cast(value AS DATE) IS NOT NULL THEN 'date'
           END,
           CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
               AND try_cast(value AS TIMESTAMP)::VARCHAR = value
                THEN 'timestamp_ntz' END,
           CASE WHEN json_valid(value) THEN
               CASE WHEN len(json_keys(value)) = list_unique(json_keys(value)) THEN 'variant' END
           END
       ], lambda family: family IS NOT NULL) AS families,
       length(split_part(value, '.', 2)) AS scale,
       length(ltrim(split_part(value, '.', 1), '-0')) AS whole_digits
FROM (
    SELECT c.dataset, c.wave, file_name, file_no, file_row_number, column_name, fields[place] AS value
    FROM csv_records JOIN csv_columns c USING (file_name)
)
WHERE value IS NOT NULL
