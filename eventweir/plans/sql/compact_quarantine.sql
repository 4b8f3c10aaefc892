SELECT file_id, line_no, line, timezone('UTC', written_at)::DATE AS written_date,
    count(*) OVER (PARTITION BY line) AS n_copies
FROM bad_records
WHERE trim(line, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY line ORDER BY written_at, file_id, line_no) = 1
