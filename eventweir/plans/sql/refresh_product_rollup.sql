WITH {{merged}}
SELECT product_id, event_timestamp::DATE AS event_date, count(*) AS n_events,
    {{type_counts}}, {{revenue}} AS revenue
FROM merged
GROUP BY ALL
