WITH {{first_deliveries}},
blockers AS (
    SELECT event_id, delivery_id AS blocking_delivery_id FROM first_deliveries
        WHERE NOT {{is_valid}})
SELECT {{fields}}, delivery_id, blocking_delivery_id,
    count(*) OVER (PARTITION BY event_id) AS n_valid_copies
FROM feed JOIN blockers USING (event_id)
WHERE {{is_valid}}
QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY event_id)
