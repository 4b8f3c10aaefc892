WITH {{log}},
said AS (
    SELECT run_id, line_no, logged_at, unnest(regexp_extract(message,
        '^Batch (\d{1,9}): (?:(storing|quarantining) (\d{1,9}) rows'
        || '|(stored|nothing to store|nothing to quarantine))$',
        ['batch', 'doing', 'size', 'done']))
    FROM heads WHERE component = 'job'),
mentions AS (
    SELECT run_id, batch::BIGINT AS batch_id, line_no, logged_at, doing || done AS kind,
        coalesce(TRY_CAST(size AS BIGINT), 0) AS n,
        max(line_no) FILTER (done = 'stored') OVER (PARTITION BY run_id, batch::BIGINT) AS end_line
    FROM said WHERE batch <> '')
SELECT run_id, batch_id,
    arg_max(n, line_no) FILTER (kind IN ('storing', 'nothing to store')) AS n_valid,
    arg_max(n, line_no) FILTER (kind IN ('quarantining', 'nothing to quarantine')) AS n_invalid,
    (epoch_us(max(logged_at) FILTER (line_no = end_line))
     - epoch_us(arg_max(logged_at, line_no) FILTER (kind = 'storing' AND line_no < end_line))
    ) / 1e6 AS write_seconds
FROM mentions
GROUP BY run_id, batch_id
