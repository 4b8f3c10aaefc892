WITH {{attempts}},
placed AS (
    SELECT *, lead(end_ts) OVER writes AS next_end, row_number() OVER writes AS place
    FROM attempts
    WINDOW writes AS (PARTITION BY run_id, sink ORDER BY start_ts, attempt_id)),
failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY run_id, sink ORDER BY place) AS stretch
    FROM placed WHERE status <> 'ok')
SELECT first(attempt_id ORDER BY place) AS first_attempt_id, run_id, sink,
    min(start_ts) AS began_at, count(*) AS n_attempts,
        last(next_end ORDER BY place) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(began_at)) / 1e6 AS outage_seconds
FROM failures
GROUP BY run_id, sink, stretch
