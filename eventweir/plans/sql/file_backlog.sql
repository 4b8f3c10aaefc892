WITH {{committed_files}}
SELECT a.attempt_id, a.run_id, count(f.run_id) AS n_waiting,
    coalesce(sum(f.size_bytes), 0)::BIGINT AS bytes_waiting, min(f.available_at) AS oldest_available
FROM attempts a LEFT JOIN files f
    ON f.run_id = a.run_id AND f.available_at <= a.start_ts
       AND coalesce(f.committed_at, 'infinity') > a.start_ts
WHERE a.sink = 'table'
GROUP BY a.attempt_id, a.run_id
