{{attempts}},
files AS (
    SELECT f.run_id, f.size_bytes, timezone('UTC', f.available_at) AS available_at,
        (SELECT min(end_ts) FROM attempts a
         WHERE a.sink = 'table' AND a.status = 'ok'
           AND a.run_id = f.run_id AND a.batch_id = f.batch_id) AS committed_at
    FROM source_files f)
