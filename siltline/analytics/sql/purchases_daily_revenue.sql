SELECT event_date::DATE AS event_day, country, currency, payment_method,
       count(*) AS purchases, count(DISTINCT id) AS buyers,
       sum(amount) FILTER (isfinite(amount)) AS revenue, avg(amount) FILTER (isfinite(amount)) AS mean_amount
FROM staged_user_events
WHERE event_type = 'purchase'
GROUP BY ALL
