SELECT id, event_type, event_date, count(*) AS copies, count(DISTINCT file_name) AS files,
       count(DISTINCT [name, country, source_platform, event_metadata]) AS versions,
       min(ingested_timestamp) AS first_ingested, max(ingested_timestamp) AS last_ingested
FROM raw_user_events
GROUP BY id, event_type, event_date
HAVING count(*) > 1
