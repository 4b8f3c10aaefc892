attempts AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', start_ts) AS start_ts,
        timezone('UTC', end_ts) AS end_ts),
        (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS took
    FROM batch_attempts)
