WITH marked AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'view') OVER (
        PARTITION BY product_id, user_id) AS first_view
    FROM stored_events)
SELECT product_id,
    count(DISTINCT user_id) FILTER (event_type = 'view') AS n_viewers,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS n_buyers,
    count(DISTINCT user_id) FILTER (event_type = 'purchase' AND event_timestamp >= first_view)
        AS n_converted,
    n_converted / nullif(n_viewers, 0) AS conversion_rate,
    {{revenue}} AS revenue
FROM marked
GROUP BY product_id
