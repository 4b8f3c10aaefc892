WITH {{feed}},
marked AS (
    SELECT batch_id, {{is_valid}} AS is_valid,
        delivery_id = min(delivery_id) OVER (PARTITION BY event_id) AS survives
    FROM feed)
SELECT batch_id, count(*) AS n_read, count(*) FILTER (NOT survives) AS n_duplicate,
    count(*) FILTER (survives AND is_valid) AS n_valid,
    count(*) FILTER (survives AND NOT is_valid) AS n_invalid
FROM marked
GROUP BY batch_id
