(user_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
 AND (event_type <> 'purchase' OR price IS NOT NULL))
