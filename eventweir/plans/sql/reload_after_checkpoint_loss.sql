WITH {{feed}},
judged AS (SELECT {{judged}} FROM feed),
both_runs AS (
    SELECT *, 1 AS run_no FROM judged WHERE arrived_at < TIMESTAMP '2025-03-07'
    UNION ALL
    SELECT *, 2 FROM judged WHERE arrived_at >= TIMESTAMP '2025-03-05'),
survivors AS (
    SELECT * FROM both_runs
    QUALIFY row_number() OVER (PARTITION BY run_no, event_id ORDER BY delivery_id) = 1)
SELECT {{fields}}, delivery_id, run_no
FROM survivors
WHERE rejected_by IS NULL
QUALIFY run_no = max(run_no) OVER (PARTITION BY event_id)
