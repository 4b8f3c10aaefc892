WITH {{stored}},
counts AS (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, product_id, count(*) AS n_views
    FROM stored WHERE event_type = 'view' GROUP BY ALL)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY n_views DESC, product_id)::INT AS place,
    product_id, n_views
FROM counts
QUALIFY place <= 10
