SELECT date_trunc('week', event_date)::DATE AS week_start, referrer, count(*) AS signups,
       count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share,
       median(session_duration::DOUBLE) AS median_duration
FROM staged_user_events
WHERE country = 'DE' AND event_type = 'signup' AND event_date IS NOT NULL
GROUP BY week_start, referrer
