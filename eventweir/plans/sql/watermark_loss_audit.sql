WITH {{feed}},
timed AS (SELECT * FROM feed WHERE event_timestamp IS NOT NULL),
marked AS (
    SELECT *, max(event_timestamp) FILTER (event_timestamp <= arrived_at) OVER (
        ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM timed)
SELECT arrived_at::DATE AS arrival_date, limit_minutes, count(*) AS n_rows,
    count(*) FILTER (event_timestamp < high_mark - to_minutes(limit_minutes)) AS n_late
FROM (SELECT *, unnest([1, 10, 60, 1440]) AS limit_minutes FROM marked)
GROUP BY ALL
