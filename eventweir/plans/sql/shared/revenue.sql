coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(20, 2)
