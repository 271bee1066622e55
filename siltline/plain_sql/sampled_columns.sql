-- The columns of each dataset's first five files, typed from those files.
SELECT dataset, column_name,
       row_number() OVER (PARTITION BY dataset ORDER BY min((file_name, place)))::INT AS ordinal,
       CASE
           WHEN bool_and('boolean' IN families) THEN 'boolean'
           WHEN bool_and('bigint' IN families) THEN 'bigint'
           WHEN bool_and('decimal' IN families) AND max(scale) + max(whole_digits) <= 38
               THEN 'decimal(38,' || max(scale) || ')'
           WHEN bool_and('double' IN families) THEN 'double'
           WHEN bool_and('date' IN families) THEN 'date'
           WHEN bool_and('timestamp_ntz' IN families) THEN 'timestamp_ntz'
           ELSE 'string'
       END AS data_type,
       count(value) AS sampled_values
FROM csv_columns c LEFT JOIN csv_cells USING (dataset, file_name, column_name)
WHERE c.file_no <= 5
GROUP BY dataset, column_name
