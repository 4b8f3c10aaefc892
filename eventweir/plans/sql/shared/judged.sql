* REPLACE (if(regexp_full_match(event_id, {{uuid}}), lower(event_id), event_id) AS event_id),
CASE WHEN NOT {{is_valid}} THEN 'validation'
     WHEN regexp_full_match(event_id, {{uuid}}) AND product_id IS NOT NULL
          AND event_type IN ('view', 'purchase') THEN NULL
     ELSE 'constraint' END AS rejected_by
