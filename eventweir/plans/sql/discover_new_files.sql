SELECT file_id, count(*) FILTER (line_no <> 1 AND trim(line, ' ') <> '') AS n_records,
    3 * (row_number() OVER (ORDER BY file_id) - 1) // count(*) OVER () AS batch_no
FROM csv_lines
GROUP BY file_id
