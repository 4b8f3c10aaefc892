WITH {{stored}},
gaps AS (
    SELECT *, epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER (
        PARTITION BY user_id ORDER BY event_timestamp, event_id) AS gap
    FROM stored),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (
        PARTITION BY user_id ORDER BY event_timestamp, event_id) AS session_no
    FROM gaps)
SELECT user_id, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
    count(*) AS n_events, count(*) FILTER (event_type = 'purchase') AS n_purchases,
    {{revenue}} AS revenue
FROM numbered
GROUP BY user_id, session_no
