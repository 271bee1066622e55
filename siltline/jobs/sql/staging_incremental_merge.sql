WITH versions AS (
    SELECT *, date_trunc('month', ingested_timestamp)::DATE AS month FROM raw_checkouts
), states AS (
    SELECT batch_month, month, status,
           min(month) OVER checkout AS first_month,
           count(*) FILTER (month = batch_month) OVER checkout AS batch_rows
    FROM (SELECT DISTINCT month AS batch_month FROM versions) JOIN versions ON month <= batch_month
    WINDOW checkout AS (PARTITION BY batch_month, checkout_id)
    QUALIFY row_number() OVER (
        checkout ORDER BY updated_at DESC NULLS LAST, ingested_timestamp DESC, file_name, file_row_number) = 1
)
SELECT batch_month, sum(batch_rows)::BIGINT AS rows_read,
       count(*) FILTER (first_month = batch_month) AS inserted,
       count(*) FILTER (first_month < batch_month AND month = batch_month) AS updated,
       count(*) FILTER (batch_rows > 0 AND month < batch_month) AS stale,
       count(*) AS staging_rows,
       count(*) FILTER (status = 'paid') AS paid_rows
FROM states
GROUP BY batch_month
