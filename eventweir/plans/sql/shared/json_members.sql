objects AS (
    SELECT file_id, line_no, line FROM json_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END),
members AS (
    SELECT file_id, line_no, m.key AS name, m.type AS kind, m.value
    FROM objects, json_each(if(json_valid(line), line, '{}')) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY file_id, line_no, m.key))
