SELECT id, event_type, event_date, file_name, file_row_number,
       payload ->> '$.campaign' AS campaign,
       payload ->> '$.geo.town' AS geo_town,
       try_cast(
           regexp_extract(payload ->> '$.experiments[0].arm', '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
           AS DECIMAL(38,0)) AS first_test_arm
FROM first_events
