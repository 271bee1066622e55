WITH starts AS (
    SELECT id, country, event_date AS start FROM account_events WHERE event_type = 'signup'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_date) = 1
), comebacks AS (
    SELECT *, (
        SELECT min(event_date) FROM account_events e
        WHERE e.id = s.id AND event_type = 'login' AND event_date > start AND event_date <= start + INTERVAL 720 HOURS
    ) AS comeback
    FROM starts s
), conversions AS (
    SELECT *, (
        SELECT min(event_date) FROM account_events e
        WHERE e.id = c.id AND event_type = 'purchase' AND event_date > comeback
            AND event_date <= start + INTERVAL 720 HOURS
    ) AS bought
    FROM comebacks c
)
SELECT country, count(*) AS signed_up, count(comeback) AS returned, count(bought) AS purchased,
       avg((epoch_us(bought) - epoch_us(start)) / 3.6e9) AS mean_hours_to_purchase
FROM conversions
GROUP BY country
