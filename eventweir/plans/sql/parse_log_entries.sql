WITH {{log}},
continued AS (
    SELECT h.run_id, h.component, h.line_no, count(*) AS n,
        string_agg(m.line, chr(10) ORDER BY m.line_no) AS detail
    FROM (SELECT * FROM log WHERE logged_at IS NULL) m ASOF JOIN heads h
        ON m.run_id = h.run_id AND m.component = h.component AND m.line_no > h.line_no
    GROUP BY ALL)
SELECT run_id, component, line_no, logged_at, log_level, message, coalesce(n, 0) AS n_more_lines,
    detail
FROM heads LEFT JOIN continued USING (run_id, component, line_no)
