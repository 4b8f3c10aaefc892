matched AS (
    SELECT *, regexp_extract(line,
        '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d),(\d{3})'
        || '(?: - ([A-Z]+) - | \| ([A-Z]+) \| [a-z_]+ \| )(.*)$',
        ['clock', 'millis', 'dashed', 'piped', 'rest']) AS part
    FROM log_lines),
log AS (
    SELECT run_id, component, line_no, line,
        TRY_CAST(part.clock || '.' || part.millis AS TIMESTAMP) AS logged_at,
        part.dashed || part.piped AS log_level, part.rest AS message
    FROM matched),
heads AS (SELECT * FROM log WHERE logged_at IS NOT NULL)
