WITH files AS (
    SELECT file_id, max(line) FILTER (line_no = 1) AS first_line,
        count(*) FILTER (line_no <> 1 AND trim(line, ' ') <> '') AS n_records
    FROM csv_lines GROUP BY file_id),
named AS (
    SELECT *,
        ['event_id', 'user_id', 'product_id', 'event_type', 'price', 'event_timestamp'] AS expected,
        string_split(translate(first_line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ "' || chr(65279),
                               'abcdefghijklmnopqrstuvwxyz'), ',') AS found
    FROM files)
SELECT file_id,
    CASE WHEN first_line = array_to_string(expected, ',') THEN 'ok'
         WHEN found = expected THEN 'cosmetic'
         WHEN len(found) = 6 AND list_has_all(found, expected) THEN 'reordered'
         WHEN list_has_any(found, expected) THEN 'changed'
         ELSE 'missing' END AS verdict,
    n_records
FROM named
