SELECT (3 - bit_count(grouping(event_month, country, event_type)))::INT AS rollup_level,
       event_month, country, event_type,
       count(*) AS event_count, count(DISTINCT id) AS accounts, avg(session_duration::DOUBLE) AS mean_duration
FROM (SELECT *, date_trunc('month', event_date)::DATE AS event_month FROM staged_user_events)
GROUP BY ROLLUP (event_month, country, event_type)
HAVING count(*) > 0
