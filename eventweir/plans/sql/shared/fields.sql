event_id, user_id, product_id, event_type, price, event_timestamp
