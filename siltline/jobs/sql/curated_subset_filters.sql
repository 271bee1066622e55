SELECT subset_name, id, event_type, event_date, country, device, session_duration, payment_method
FROM (
    SELECT *, unnest([
        'everything',
        CASE WHEN country IN ('SE', 'DK') AND event_type = 'purchase' THEN 'nordic_purchases' END,
        CASE WHEN payment_method = 'gift  card' THEN 'gift_cards' END,
        CASE WHEN device != 'phone' AND session_duration >= 30 THEN 'long_visits' END
    ]) AS subset_name
    FROM staged_user_events
)
WHERE subset_name IS NOT NULL
