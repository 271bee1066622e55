SELECT subset_name, id, event_type, event_date,
       CASE WHEN NOT was_in THEN 'entered' WHEN NOT is_in THEN 'left' ELSE 'changed' END AS change_type,
       CASE WHEN was_in THEN old_amount END AS old_amount,
       CASE WHEN is_in THEN new_amount END AS new_amount
FROM (
    SELECT *, 'de_signups' AS subset_name, (old_country = 'DE') IS TRUE AS was_in, (new_country = 'DE') IS TRUE AS is_in
    FROM merge_changes WHERE event_type = 'signup'
    UNION ALL
    SELECT *, 'purchases', matched, true
    FROM merge_changes WHERE event_type = 'purchase'
)
WHERE was_in != is_in OR (is_in AND differing != '')
