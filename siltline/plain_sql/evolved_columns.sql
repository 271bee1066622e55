-- Each dataset's inferred columns, both when it is loaded wave by wave and when all waves are taken as one.
WITH runs AS (
    SELECT by_wave, dataset, file_name, CASE WHEN by_wave THEN wave ELSE 0 END AS run,
           run = min(run) OVER (PARTITION BY by_wave, dataset)
               AND row_number() OVER (PARTITION BY by_wave, dataset ORDER BY run, file_name) <= 5 AS initial
    FROM (SELECT *, unnest([true, false]) AS by_wave FROM csv_headers)
), samples AS (
    SELECT by_wave, dataset, column_name, file_name, run, initial
    FROM csv_columns JOIN runs USING (dataset, file_name)
    WINDOW same_column AS (PARTITION BY by_wave, dataset, column_name ORDER BY run, file_name)
    QUALIFY row_number() OVER same_column <= 5
        AND run = first(run) OVER same_column AND initial = first(initial) OVER same_column
)
SELECT by_wave, dataset, column_name,
       CASE
           WHEN column_name IN ('EVENT_METADATA', 'BASKET', 'CONTEXT', 'PREFERENCES') THEN 'variant'
           WHEN bool_and('boolean' IN families) THEN 'boolean'
           WHEN bool_and('bigint' IN families) THEN 'bigint'
           WHEN bool_and('decimal' IN families) AND max(scale) + max(whole_digits) <= 38
               THEN 'decimal(38,' || max(scale) || ')'
           WHEN bool_and('double' IN families) THEN 'double'
           WHEN bool_and('date' IN families) THEN 'date'
           WHEN bool_and('timestamp_ntz' IN families) THEN 'timestamp_ntz'
           ELSE 'string'
       END AS data_type,
       run AS added_in_wave, NOT initial AS evolved
FROM samples LEFT JOIN csv_cells USING (dataset, column_name, file_name)
GROUP BY by_wave, dataset, column_name, run, initial
