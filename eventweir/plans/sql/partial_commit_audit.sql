WITH {{attempts}},
tasks AS (
    SELECT *, task_id = min(task_id) FILTER (status = 'ok') OVER (
        PARTITION BY attempt_id, slice_no) AS commits
    FROM write_tasks),
sliced AS (
    SELECT attempt_id, count(DISTINCT slice_no) AS n_slices,
        count(*) FILTER (commits) AS n_committed,
        coalesce(sum(n_rows) FILTER (commits), 0)::BIGINT AS rows_committed
    FROM tasks GROUP BY attempt_id)
SELECT attempt_id, run_id, batch_id, n_slices, n_committed, rows_committed,
    EXISTS (
        SELECT 1 FROM attempts retry
        WHERE retry.status = 'ok' AND retry.run_id = a.run_id AND retry.sink = a.sink
          AND retry.batch_id = a.batch_id AND retry.start_ts > a.start_ts) AS repaired
FROM attempts a JOIN sliced USING (attempt_id)
WHERE status <> 'ok' AND n_committed > 0
