SELECT file_name, file_row_number,
       fields[list_position(header, 'ID')] AS id,
       fields[list_position(header, 'EMAIL')] AS email,
       fields[list_position(header, 'TIER')] AS tier,
       fields[list_position(header, 'POSTCODE')] AS postcode,
       fields[list_position(header, 'BALANCE')] AS balance,
       fields[list_position(header, 'RISK_SCORE')] AS risk_score,
       fields[list_position(header, 'NEWSLETTER')] AS newsletter,
       fields[list_position(header, 'BORN_ON')] AS born_on,
       fields[list_position(header, 'UPDATED_AT')] AS updated_at,
       fields[list_position(header, 'FAX')] AS fax,
       fields[list_position(header, 'POINTS')] AS points,
       fields[list_position(header, 'PREFERENCES')] AS preferences
FROM csv_records
WHERE dataset = 'user_profiles'
