SELECT country, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, id))::INT AS buyer_rank, id,
       count(*) AS purchases, max(event_date) AS last_purchase
FROM first_events
WHERE event_type = 'purchase' AND id IS NOT NULL
GROUP BY country, id
QUALIFY buyer_rank <= 10
