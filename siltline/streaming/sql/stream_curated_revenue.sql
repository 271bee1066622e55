SELECT event_date::DATE AS event_day, currency, count(*) AS purchases, sum(amount) AS revenue
FROM first_events
WHERE event_type = 'purchase' AND event_date IS NOT NULL
GROUP BY event_day, currency
