WITH {{feed}}
SELECT delivery_id, {{fields}}
FROM (SELECT {{judged}} FROM feed)
WHERE rejected_by IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id) = 1
