lines AS (SELECT * FROM csv_lines WHERE line_no <> 1 AND trim(line, ' ') <> ''),
{{split_records}}
