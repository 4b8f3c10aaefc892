WITH tasks AS (
    SELECT *, if(status = 'ok', (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6, NULL) AS took
    FROM write_tasks JOIN (SELECT DISTINCT attempt_id, run_id
        FROM batch_attempts) USING (attempt_id))
SELECT run_id, slice_no, count(*) AS n_tasks, count(*) FILTER (status <> 'ok') AS n_failed,
    count(*) FILTER (try_no > 0) AS n_retries,
    coalesce(sum(n_rows) FILTER (status = 'ok'), 0)::BIGINT AS rows_written,
    avg(took) AS avg_seconds, max(took) AS max_seconds,
        count(*) FILTER (took = longest) AS n_slowest
FROM (SELECT *, max(took) OVER (PARTITION BY attempt_id) AS longest FROM tasks)
GROUP BY run_id, slice_no
