SELECT ingested_timestamp::DATE AS load_day, count(*) AS raw_rows,
       count(*) FILTER (NOT competes) AS no_payload_rows,
       count(*) FILTER (competes AND NOT wins) AS superseded_rows,
       count(*) FILTER (wins) AS staged_rows,
       count(*) FILTER (wins AND country = 'DE' AND event_type = 'signup') AS de_signup_rows,
       count(*) FILTER (wins AND event_type = 'purchase') AS purchase_rows
FROM (
    SELECT *, coalesce(entries > 0, false) AS competes,
           competes AND row_number() OVER (
               PARTITION BY competes, id, event_type, event_date
               ORDER BY ingested_timestamp, file_name, file_row_number) = 1 AS wins
    FROM event_payloads
)
GROUP BY load_day
