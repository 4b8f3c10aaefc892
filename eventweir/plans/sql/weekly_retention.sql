WITH {{stored}},
visits AS (SELECT user_id, date_trunc('week', event_timestamp)::DATE AS monday FROM stored),
cohorts AS (
    SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS size
    FROM visits GROUP BY user_id)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT user_id) AS n_active, count(DISTINCT user_id) / max(size) AS retention
FROM visits JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_later
