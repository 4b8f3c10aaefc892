WITH {{stored}}
SELECT count(*) AS n_rows,
    count(DISTINCT translate(event_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS n_ids,
    count(*) FILTER (NOT regexp_full_match(event_id, {{uuid}})) AS n_bad_ids,
    {{type_counts}},
    count(*) FILTER (event_type NOT IN ('view', 'purchase')) AS n_other_types,
    count(*) FILTER (event_type = 'purchase' AND price IS NULL) AS n_unpriced,
    count(*) - count(ingestion_timestamp) AS n_unstamped,
    min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
    max(ingestion_timestamp) AS last_ingestion
FROM stored
