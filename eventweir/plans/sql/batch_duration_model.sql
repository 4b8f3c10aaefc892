WITH {{attempts}}
SELECT sink, count(*) AS n_attempts,
    if(count(DISTINCT n_rows) > 1, regr_intercept(took, n_rows), NULL) AS fixed_seconds,
    if(count(DISTINCT n_rows) > 1, regr_slope(took, n_rows), NULL) AS seconds_per_row,
    if(count(DISTINCT n_rows) > 1 AND count(DISTINCT took) > 1, regr_r2(took, n_rows), NULL)
        AS r_squared
FROM attempts
WHERE status = 'ok' AND n_rows IS NOT NULL AND end_ts IS NOT NULL
GROUP BY sink
