WITH {{stored}},
{{first_deliveries}},
expected AS (SELECT * FROM first_deliveries WHERE event_id IS NOT NULL AND {{is_valid}}),
compared AS (
    SELECT coalesce(e.event_timestamp, s.event_timestamp)::DATE AS event_date,
        CASE WHEN s.event_id IS NULL THEN 'missing'
             WHEN e.event_id IS NULL THEN 'table_only'
             WHEN e.user_id = s.user_id AND e.product_id = s.product_id
                  AND e.event_type = s.event_type AND e.price IS NOT DISTINCT FROM s.price
                  AND e.event_timestamp = s.event_timestamp THEN 'equal'
             ELSE 'different' END AS result
    FROM expected e FULL JOIN stored s ON e.event_id = s.event_id)
SELECT event_date, count(*) FILTER (result = 'missing') AS n_missing,
    count(*) FILTER (result = 'equal') AS n_equal,
    count(*) FILTER (result = 'different') AS n_different,
    count(*) FILTER (result = 'table_only') AS n_table_only
FROM compared
GROUP BY event_date
