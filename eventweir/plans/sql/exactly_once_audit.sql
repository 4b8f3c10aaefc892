WITH {{attempts}},
runs AS (
    SELECT run_id, max(batch_id) - least(min(batch_id), 0) + 1 AS n_due FROM attempts GROUP BY ALL),
sinks AS (
    SELECT run_id, sink FROM attempts
    UNION SELECT run_id, unnest(['table', 'quarantine']) FROM runs),
batches AS (
    SELECT run_id, sink, batch_id, count(*) FILTER (status = 'ok') AS n_writes
    FROM attempts
    GROUP BY ALL)
SELECT run_id, sink,
    count(*) FILTER (n_writes = 1) AS n_written_once,
    count(*) FILTER (n_writes > 1) AS n_written_again,
    count(*) FILTER (n_writes = 0) AS n_never_written,
    n_due - count(batch_id) AS n_never_tried
FROM runs JOIN sinks USING (run_id) LEFT JOIN batches USING (run_id, sink)
GROUP BY run_id, sink, n_due
