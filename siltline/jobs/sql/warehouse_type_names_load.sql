WITH misfits AS (
    SELECT file_name, file_row_number
    FROM csv_cells
    WHERE NOT CASE
        WHEN column_name IN ('ID', 'POINTS') THEN 'decimal' IN families AND try_cast(value AS DECIMAL(38,0)) IS NOT NULL
        WHEN column_name = 'BALANCE'
            THEN 'decimal' IN families AND coalesce(abs(try_cast(value AS DECIMAL(38,2))) < 1000, false)
        WHEN column_name = 'EMAIL' THEN length(value) <= 26
        WHEN column_name = 'POSTCODE' THEN length(value) <= 20
        WHEN column_name = 'RISK_SCORE' THEN 'double' IN families
        WHEN column_name = 'NEWSLETTER' THEN 'boolean' IN families
        WHEN column_name = 'BORN_ON' THEN 'date' IN families
        WHEN column_name = 'UPDATED_AT' THEN 'timestamp_ntz' IN families
        WHEN column_name = 'PREFERENCES' THEN 'variant' IN families
        ELSE true
    END
), accepted AS MATERIALIZED (
    SELECT * FROM csv_records ANTI JOIN misfits USING (file_name, file_row_number) WHERE dataset = 'user_profiles'
)
SELECT file_name, file_row_number,
       fields[list_position(header, 'ID')]::DECIMAL(38,0) AS id,
       fields[list_position(header, 'EMAIL')] AS email,
       fields[list_position(header, 'TIER')] AS tier,
       fields[list_position(header, 'POSTCODE')] AS postcode,
       fields[list_position(header, 'BALANCE')]::DECIMAL(5,2) AS balance,
       fields[list_position(header, 'RISK_SCORE')]::DOUBLE AS risk_score,
       fields[list_position(header, 'NEWSLETTER')]::BOOLEAN AS newsletter,
       fields[list_position(header, 'BORN_ON')]::DATE AS born_on,
       fields[list_position(header, 'UPDATED_AT')]::TIMESTAMP AS updated_at,
       fields[list_position(header, 'POINTS')]::DECIMAL(38,0) AS points
FROM accepted
