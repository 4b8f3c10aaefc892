WITH {{feed}}
SELECT delivery_id, event_id,
    concat_ws(',',
        if(event_id IS NULL, 'null_event_id', NULL),
        if(NOT regexp_full_match(event_id, {{uuid}}), 'bad_event_id', NULL),
        if(product_id IS NULL, 'null_product_id', NULL),
        if(event_type NOT IN ('view', 'purchase'), 'unknown_event_type', NULL),
        if(length(event_type) > 20, 'long_event_type', NULL)) AS violations
FROM feed
WHERE {{is_valid}} AND violations <> ''
