WITH {{attempts}}
SELECT run_id, sink, time_bucket(INTERVAL 5 MINUTE, start_ts) AS window_start,
    count(*) AS n_attempts, count(*) FILTER (status <> 'ok') AS n_failed,
    100 * count(*) FILTER (status = 'ok') / count(*) AS success_pct,
    min(start_ts) FILTER (status <> 'ok') AS first_failure
FROM attempts
GROUP BY run_id, sink, window_start
HAVING n_failed > 0
