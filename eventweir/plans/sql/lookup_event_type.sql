WITH {{stored}}
SELECT * FROM stored WHERE event_type = 'purchase'
