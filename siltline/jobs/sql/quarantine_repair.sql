WITH mendable AS MATERIALIZED (
    SELECT file_name, file_row_number, list(column_name) AS mended, any_value(header) AS header, any_value(fields)
        AS fields
    FROM declared_misfits m JOIN csv_records USING (file_name, file_row_number)
    WHERE m.dataset = 'user_profiles'
    GROUP BY file_name, file_row_number
    HAVING bool_and(column_name IN ('BORN_ON', 'NEWSLETTER') OR column_name = 'BALANCE'
        AND regexp_full_match(value, '-?[0-9]{1,36},[0-9]{2}'))
)
SELECT file_name, file_row_number,
       fields[list_position(header, 'ID')]::BIGINT AS id,
       replace(fields[list_position(header, 'BALANCE')], ',', '.')::DECIMAL(38,2) AS balance,
       CASE WHEN 'BORN_ON' NOT IN mended THEN fields[list_position(header, 'BORN_ON')] END::DATE AS born_on,
       fields[list_position(header, 'UPDATED_AT')]::TIMESTAMP AS updated_at
FROM mendable
