WITH {{first_deliveries}},
{{quarantined_records}},
seen AS (SELECT event_id AS seen_id FROM stored_events UNION SELECT event_id FROM records)
SELECT delivery_id, {{fields}}
FROM first_deliveries ANTI JOIN seen ON event_id IS NOT DISTINCT FROM seen_id
