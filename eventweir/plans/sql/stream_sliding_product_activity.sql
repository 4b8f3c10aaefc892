WITH {{feed}},
on_time AS (
    SELECT DISTINCT event_id, product_id, event_type, event_timestamp
    FROM feed
    WHERE event_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('view', 'purchase')
      AND event_timestamp BETWEEN arrived_at - INTERVAL 10 MINUTE
          AND arrived_at + INTERVAL 10 MINUTE),
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM on_time)
SELECT window_start, product_id, {{type_counts}} FROM windowed GROUP BY ALL
