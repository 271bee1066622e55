SELECT date_trunc('month', ingested_timestamp)::DATE AS load_month,
       count(*) AS rows_before, count(DISTINCT r) AS rows_after, count(DISTINCT file_name) AS source_files,
       min(ingested_timestamp) AS first_ingested, max(ingested_timestamp) AS last_ingested
FROM raw_user_events r
GROUP BY load_month
