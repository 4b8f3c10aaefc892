WITH {{attempts}},
entries AS (SELECT run_id, sink, unnest(phases) AS entry FROM attempts WHERE status = 'ok'),
totals AS (
    SELECT run_id, sink, coalesce(entry.phase, 'unknown') AS phase,
        sum(entry.millis)::BIGINT AS total_millis
    FROM entries WHERE entry.millis IS NOT NULL GROUP BY ALL)
SELECT *,
    100 * total_millis / nullif(sum(total_millis) OVER (PARTITION BY run_id, sink), 0) AS share_pct
FROM totals
