WITH {{feed}}
SELECT delivery_id, {{fields}}, count(*) OVER (PARTITION BY event_id) AS n_copies
FROM feed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp NULLS LAST,
    delivery_id) = 1
