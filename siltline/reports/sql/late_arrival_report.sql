SELECT event_date::DATE AS event_day, count(*) AS event_count,
       count(*) FILTER (hours < 0) AS ahead,
       count(*) FILTER (hours >= 0 AND hours < 24) AS within_day,
       count(*) FILTER (hours >= 24 AND hours < 168) AS within_week,
       count(*) FILTER (hours >= 168) AS later,
       max(arrival) AS last_arrival
FROM (
    SELECT event_date, min(ingested_timestamp) AS arrival, (epoch_us(arrival) - epoch_us(event_date)) / 3.6e9 AS hours
    FROM raw_user_events
    WHERE event_date IS NOT NULL
    GROUP BY id, event_type, event_date
)
GROUP BY event_day
