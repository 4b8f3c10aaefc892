{{feed}},
survivors AS (
    SELECT * FROM (SELECT {{judged}} FROM feed)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id) = 1)
