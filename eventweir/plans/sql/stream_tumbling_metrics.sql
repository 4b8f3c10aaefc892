WITH {{first_deliveries}}
SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, count(*) AS n_events,
    {{type_counts}}, {{revenue}} AS revenue
FROM first_deliveries
WHERE {{is_valid}}
GROUP BY window_start
