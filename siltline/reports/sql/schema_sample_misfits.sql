WITH checked AS (
    SELECT *, NOT (split_part(data_type, '(', 1) IN families
            AND coalesce(whole_digits + try_cast(regexp_extract(data_type, ',([0-9]+)', 1) AS INT) <= 38, true))
                AS misfit
    FROM sampled_columns LEFT JOIN csv_cells USING (dataset, column_name)
)
SELECT dataset, column_name, data_type AS sampled_type,
       CASE
           WHEN bool_and('boolean' IN families) THEN 'boolean'
           WHEN bool_and('bigint' IN families) THEN 'bigint'
           WHEN bool_and('decimal' IN families) AND max(scale) + max(whole_digits) <= 38
               THEN 'decimal(38,' || max(scale) || ')'
           WHEN bool_and('double' IN families) THEN 'double'
           WHEN bool_and('date' IN families) THEN 'date'
           WHEN bool_and('timestamp_ntz' IN families) THEN 'timestamp_ntz'
           ELSE 'string'
       END AS full_type,
       count(value) AS non_null_values,
       count(*) FILTER (misfit) AS misfit_values,
       count(DISTINCT file_name) FILTER (misfit) AS misfit_files,
       min(value) FILTER (misfit) AS least_misfit
FROM checked
GROUP BY dataset, column_name, data_type
