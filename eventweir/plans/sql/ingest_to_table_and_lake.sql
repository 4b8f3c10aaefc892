WITH {{stored}},
{{feed_survivors}},
lake AS (SELECT {{fields}} FROM survivors WHERE rejected_by IS NULL),
merged AS (
    SELECT * FROM lake UNION ALL SELECT {{fields}} FROM stored ANTI JOIN lake USING (event_id)),
table_days AS (
    SELECT event_timestamp::DATE AS event_date, count(*) AS n_table FROM merged GROUP BY ALL),
lake_days AS (
    SELECT event_timestamp::DATE AS event_date, count(*) AS n, {{revenue}} AS revenue
    FROM lake GROUP BY ALL)
SELECT event_date, n_table, coalesce(n, 0) AS n_lake, coalesce(revenue, 0) AS lake_revenue
FROM table_days LEFT JOIN lake_days USING (event_date)
