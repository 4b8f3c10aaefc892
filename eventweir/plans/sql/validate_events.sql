WITH {{feed}}
SELECT delivery_id, price, {{is_valid}} AS is_valid,
    concat_ws(',',
        if(user_id IS NULL, 'missing_user_id', NULL),
        if(event_type IS NULL, 'missing_event_type', NULL),
        if(event_timestamp IS NULL, 'missing_event_timestamp', NULL),
        if(event_type = 'purchase' AND price IS NULL, 'missing_price', NULL)) AS reasons
FROM feed
