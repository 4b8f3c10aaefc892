WITH {{attempts}},
writes AS (
    SELECT *, attempt_id = min(attempt_id) FILTER (status = 'ok') OVER (
        PARTITION BY run_id, batch_id) AS commits
    FROM attempts WHERE sink = 'table')
SELECT run_id, count(*) AS n_attempts, count(DISTINCT batch_id) AS n_batches,
    count(*) FILTER (commits) AS n_committed, 100 * n_committed / n_batches AS success_pct,
    coalesce(sum(n_rows) FILTER (commits), 0)::BIGINT AS n_records,
    avg(n_rows) FILTER (commits) AS avg_records,
    (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 1e6 AS runtime_seconds,
    if(runtime_seconds > 0, n_records / runtime_seconds, NULL) AS records_per_second,
    60 * records_per_second AS records_per_minute,
    min(took) FILTER (commits) AS min_seconds, avg(took) FILTER (commits) AS avg_seconds,
    max(took) FILTER (commits) AS max_seconds
FROM writes
GROUP BY run_id
