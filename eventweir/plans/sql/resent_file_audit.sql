WITH files AS (
    SELECT file_id, list(line ORDER BY line_no) AS body
    FROM csv_lines WHERE line_no <> 1 AND trim(line, ' ') <> '' GROUP BY file_id)
SELECT file_id, min(file_id) OVER (PARTITION BY body) AS original_file_id, len(body) AS n_records
FROM files
QUALIFY file_id > original_file_id
