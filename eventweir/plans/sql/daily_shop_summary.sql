WITH {{stored}},
daily AS (
    SELECT event_timestamp::DATE AS event_date, {{type_counts}},
        count(DISTINCT user_id) AS n_users,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS n_buyers,
        {{revenue}} AS revenue
    FROM stored GROUP BY event_date)
SELECT *, sum(revenue) OVER (
    ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
)::DECIMAL(20, 2) AS revenue_7d
FROM daily
