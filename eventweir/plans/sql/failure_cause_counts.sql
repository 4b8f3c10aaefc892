WITH {{log}},
named AS (
    SELECT *, regexp_extract(line,
        '^(?:Caused by: )?((?:[a-z_]\w*\.)+[A-Z][\w$]*|\w*(?:Error|Exception)'
        || '|(?:[A-Z][a-z0-9]+){2,})(?::|$)', 1) AS cause
    FROM log
    WHERE logged_at IS NULL),
causes AS (
    SELECT h.run_id, h.component, h.line_no, arg_max(n.cause, n.line_no) AS cause
    FROM (SELECT * FROM named WHERE cause <> '') n ASOF JOIN heads h
        ON n.run_id = h.run_id AND n.component = h.component AND n.line_no > h.line_no
    GROUP BY ALL),
failures AS (
    SELECT run_id, component, message, logged_at, arg_max(cause, line_no) AS cause
    FROM heads LEFT JOIN causes USING (run_id, component, line_no)
    WHERE log_level = 'ERROR'
    GROUP BY ALL)
SELECT component, coalesce(cause, 'unknown') AS cause, count(*) AS n_failures,
    count(DISTINCT run_id) AS n_runs, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM failures
GROUP BY ALL
