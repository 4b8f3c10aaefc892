WITH {{committed_files}}
SELECT run_id, count(*) AS n_files, count(waited) AS n_committed,
    min(waited) AS min_seconds, avg(waited) AS avg_seconds, max(waited) AS max_seconds
FROM (SELECT run_id, (epoch_us(committed_at) - epoch_us(available_at)) / 1e6 AS waited FROM files)
GROUP BY run_id
