SELECT fields[list_position(header, 'ID')]::BIGINT AS id,
       fields[list_position(header, 'EMAIL')] AS email,
       fields[list_position(header, 'TIER')] AS tier,
       fields[list_position(header, 'POSTCODE')] AS postcode,
       fields[list_position(header, 'BALANCE')]::DECIMAL(38,2) AS balance,
       fields[list_position(header, 'RISK_SCORE')]::DOUBLE AS risk_score,
       fields[list_position(header, 'NEWSLETTER')]::BOOLEAN AS newsletter,
       fields[list_position(header, 'BORN_ON')]::DATE AS born_on,
       fields[list_position(header, 'UPDATED_AT')]::TIMESTAMP AS updated_at,
       fields[list_position(header, 'POINTS')] AS points,
       file_name, file_row_number
FROM accepted_records
WHERE dataset = 'user_profiles'
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, wave DESC, file_name, file_row_number) = 1
