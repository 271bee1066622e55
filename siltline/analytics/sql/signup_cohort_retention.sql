WITH starts AS (
    SELECT id, min(event_date) AS start, date_trunc('week', start)::DATE AS cohort_week
    FROM account_events WHERE event_type = 'signup' GROUP BY id
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM starts GROUP BY cohort_week
)
SELECT cohort_week, ((event_date::DATE - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT id) AS active_accounts, cohort_size, count(DISTINCT id) / cohort_size AS retention
FROM account_events JOIN starts USING (id) JOIN sizes USING (cohort_week)
WHERE event_date >= start
GROUP BY cohort_week, week_offset, cohort_size
