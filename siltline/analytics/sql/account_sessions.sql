WITH marked AS (
    SELECT *, event_date - lag(event_date) OVER (
        PARTITION BY id ORDER BY event_date) > INTERVAL 1800 SECONDS AS after_gap
    FROM account_events
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY event_date) AS session FROM marked
)
SELECT id, min(event_date) AS session_start, max(event_date) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(*) FILTER (event_type = 'logout') > 0 AS has_logout
FROM numbered
GROUP BY id, session
