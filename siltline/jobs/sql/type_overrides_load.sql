WITH misfits AS (
    SELECT file_name, file_row_number
    FROM csv_cells LEFT JOIN sampled_columns USING (dataset, column_name)
    WHERE NOT CASE
        WHEN column_name = 'ID' THEN 'decimal' IN families AND try_cast(value AS DECIMAL(38,0)) IS NOT NULL
        WHEN column_name = 'BALANCE' THEN 'decimal' IN families AND try_cast(value AS DECIMAL(12,1)) IS NOT NULL
        WHEN column_name IN ('POSTCODE', 'BORN_ON') OR data_type IS NULL THEN true
        ELSE split_part(data_type, '(', 1) IN families
            AND coalesce(whole_digits + try_cast(regexp_extract(data_type, ',([0-9]+)', 1) AS INT) <= 38, true)
    END
), accepted AS MATERIALIZED (
    SELECT * FROM csv_records ANTI JOIN misfits USING (file_name, file_row_number) WHERE dataset = 'user_profiles'
)
SELECT file_name, file_row_number,
       fields[list_position(header, 'ID')]::DECIMAL(38,0) AS id,
       fields[list_position(header, 'POSTCODE')] AS postcode,
       fields[list_position(header, 'BALANCE')]::DECIMAL(12,1) AS balance,
       fields[list_position(header, 'BORN_ON')] AS born_on
FROM accepted
