{{feed}},
first_deliveries AS (
    SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id) = 1)
