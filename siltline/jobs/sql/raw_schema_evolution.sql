WITH loaded AS (
    SELECT dataset, column_name, value
    FROM csv_cells SEMI JOIN (SELECT * FROM evolved_records WHERE by_wave) USING (file_name, file_row_number)
)
SELECT dataset, column_name, data_type, added_in_wave, evolved, count(value) AS non_null_rows
FROM evolved_columns LEFT JOIN loaded USING (dataset, column_name)
WHERE by_wave
GROUP BY dataset, column_name, data_type, added_in_wave, evolved
