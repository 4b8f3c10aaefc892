WITH {{stored}}
SELECT user_id, {{type_counts}}, {{revenue}} AS spend,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    max(event_timestamp) FILTER (event_type = 'purchase') AS last_purchase,
    last(product_id ORDER BY event_timestamp, product_id) AS last_product_id
FROM stored
GROUP BY user_id
