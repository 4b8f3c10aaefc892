WITH {{attempts}},
commits AS (
    SELECT run_id, batch_id, coalesce(n_rows, 0) AS n_rows, took AS batch_seconds
    FROM attempts WHERE sink = 'table' AND status = 'ok'
    QUALIFY attempt_id = min(attempt_id) OVER (PARTITION BY run_id, batch_id))
SELECT *, 100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY run_id), 0) AS share_pct,
    sum(n_rows) OVER (PARTITION BY run_id ORDER BY batch_id)::BIGINT AS rows_so_far
FROM commits
