WITH {{log}},
logged AS (
    SELECT run_id, split_part(message, ' ', 2) AS file_name,
        arg_max(split_part(message, ' ', 4), line_no)::BIGINT AS n_events
    FROM heads
    WHERE component = 'producer'
        AND regexp_full_match(message, 'Wrote [^ ]+ holding \d{1,9} events')
    GROUP BY run_id, file_name),
listed AS (SELECT run_id, file_name, count(batch_id) AS n_taken FROM source_files GROUP BY ALL)
SELECT run_id, file_name,
    CASE WHEN n_taken IS NULL THEN 'not_listed'
         WHEN n_events IS NULL THEN 'not_logged'
         WHEN n_taken = 0 THEN 'not_taken' END AS finding,
    n_events
FROM logged FULL JOIN listed USING (run_id, file_name)
WHERE finding IS NOT NULL
