-- The rows in every table of every dataset after each run, for both ways of loading the waves.
WITH runs AS (
    SELECT DISTINCT unnest([true, false]) AS by_wave, w.wave AS run, dataset
    FROM (SELECT DISTINCT wave FROM landing_files) w JOIN csv_headers h ON h.wave <= w.wave
    WHERE dataset IS NOT NULL
), ranked AS (
    SELECT runs.*, r.* EXCLUDE (by_wave, dataset),
           competes AND row_number() OVER (
               PARTITION BY runs.by_wave, run, runs.dataset, competes, key
               ORDER BY CASE WHEN runs.dataset = 'user_events' AND runs.by_wave THEN wave END,
                        CASE WHEN runs.dataset != 'user_events' THEN updated_at END DESC NULLS LAST,
                        file_name, file_row_number) = 1 AS wins
    FROM runs LEFT JOIN evolved_records r ON r.by_wave = runs.by_wave AND r.dataset = runs.dataset AND wave <= run
)
SELECT by_wave, run AS wave, dataset, table_name,
       count(*) FILTER (CASE table_name
           WHEN 'raw' THEN file_name IS NOT NULL
           WHEN 'staging' THEN wins
           WHEN 'de_signups' THEN wins AND country = 'DE' AND event_type = 'signup'
           WHEN 'purchases' THEN wins AND event_type = 'purchase'
           WHEN 'paid' THEN wins AND status = 'paid'
           WHEN 'pro' THEN wins AND tier = 'pro'
       END) AS row_count
FROM (
    SELECT *, unnest(['raw', 'staging'] || CASE dataset
        WHEN 'user_events' THEN ['de_signups', 'purchases'] WHEN 'checkouts' THEN ['paid'] ELSE ['pro'] END)
            AS table_name
    FROM ranked
)
GROUP BY by_wave, run, dataset, table_name
