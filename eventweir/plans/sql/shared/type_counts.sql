count(*) FILTER (event_type = 'view') AS n_views,
count(*) FILTER (event_type = 'purchase') AS n_purchases
