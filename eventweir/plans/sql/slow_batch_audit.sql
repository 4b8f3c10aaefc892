WITH {{attempts}},
predicted AS (
    SELECT attempt_id, run_id, batch_id, sink, n_rows, took AS seconds,
        if(count(DISTINCT n_rows) OVER same_sink > 1,
           regr_intercept(took, n_rows) OVER same_sink
               + n_rows * regr_slope(took, n_rows) OVER same_sink,
           NULL) AS expected_seconds
    FROM attempts
    WHERE status = 'ok' AND n_rows IS NOT NULL AND end_ts IS NOT NULL
    WINDOW same_sink AS (PARTITION BY sink))
SELECT * FROM predicted WHERE expected_seconds > 0 AND seconds > 2 * expected_seconds
