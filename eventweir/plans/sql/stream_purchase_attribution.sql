WITH viewings AS (
    SELECT user_id, product_id, epoch_us(event_timestamp) AS micros, max(event_id) AS view_id
    FROM stored_events WHERE event_type = 'view' GROUP BY ALL),
purchases AS (
    SELECT event_id, user_id, product_id, epoch_us(event_timestamp) AS micros
    FROM stored_events WHERE event_type = 'purchase'),
nearest AS (
    SELECT p.*, v.view_id, (p.micros - v.micros) / 1e6 AS waited
    FROM purchases p ASOF LEFT JOIN viewings v
        ON p.user_id = v.user_id AND p.product_id = v.product_id AND p.micros >= v.micros)
SELECT event_id AS purchase_id, user_id, product_id, if(waited <= 1800, view_id, NULL) AS view_id,
    if(waited <= 1800, waited, NULL) AS seconds_to_purchase
FROM nearest
