WITH {{log}},
undoubled AS (
    SELECT * FROM heads WHERE component = 'job'
    QUALIFY line IS DISTINCT FROM lag(line) OVER (PARTITION BY run_id ORDER BY line_no)),
numbered AS (
    SELECT *, count(*) FILTER (message = 'Job starting') OVER (
        PARTITION BY run_id ORDER BY line_no) AS life
    FROM undoubled),
lives AS (
    SELECT run_id, min(line_no) AS first_line, arg_min(logged_at, line_no) AS started_at,
        bool_or(log_level = 'ERROR') AS crashed,
        arg_min(logged_at, line_no) FILTER (message = 'Streams running') AS running_at,
        arg_min(logged_at, line_no) FILTER (message = 'Stop requested') AS asked_at,
        arg_min(logged_at, line_no) FILTER (message = 'Job stopped cleanly') AS stopped_at
    FROM numbered WHERE life > 0 GROUP BY run_id, life)
SELECT run_id, first_line AS line_no, started_at,
    CASE WHEN stopped_at IS NOT NULL THEN 'clean'
         WHEN crashed THEN 'crashed'
         WHEN asked_at IS NOT NULL THEN 'hung'
         ELSE 'unknown' END AS ending,
    (epoch_us(running_at) - epoch_us(started_at)) / 1e6 AS startup_seconds,
    (epoch_us(stopped_at) - epoch_us(asked_at)) / 1e6 AS shutdown_seconds
FROM lives
