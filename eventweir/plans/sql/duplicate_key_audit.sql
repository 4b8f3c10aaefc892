WITH {{feed}}
SELECT event_id, count(*) AS n_deliveries,
    count(DISTINCT (user_id, product_id, event_type, price, event_timestamp)) AS n_versions,
    count(DISTINCT batch_id) AS n_batches,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM feed
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
