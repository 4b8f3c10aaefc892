WITH writes AS (
    SELECT stage_id, {{fields}} FROM staged_events
    UNION ALL
    SELECT NULL, {{fields}} FROM stored_events),
paired AS (
    SELECT *, lag(writes) OVER (PARTITION BY event_id ORDER BY stage_id NULLS FIRST) AS was
    FROM writes),
compared AS (
    SELECT *, if(was.event_id IS NULL, '', concat_ws(',',
        if(user_id IS DISTINCT FROM was.user_id, 'user_id', NULL),
        if(product_id IS DISTINCT FROM was.product_id, 'product_id', NULL),
        if(event_type IS DISTINCT FROM was.event_type, 'event_type', NULL),
        if(price IS DISTINCT FROM was.price, 'price', NULL),
        if(event_timestamp IS DISTINCT FROM was.event_timestamp, 'event_timestamp', NULL)
    )) AS changed_fields
    FROM paired)
SELECT stage_id, event_id,
    CASE WHEN was.event_id IS NULL THEN 'insert'
         WHEN changed_fields <> '' THEN 'update'
         ELSE 'repeat' END AS change_kind,
    changed_fields, was.price AS old_price, price AS new_price
FROM compared
WHERE stage_id IS NOT NULL
