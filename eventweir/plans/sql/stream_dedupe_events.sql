WITH {{first_deliveries}}
SELECT delivery_id, {{fields}} FROM first_deliveries
