WITH {{csv_records}}
SELECT file_id, line_no, n_cells,
    CASE WHEN n_cells < 6 THEN 'too_few_cells'
         WHEN n_cells > 6 THEN 'too_many_cells'
         ELSE bad_cell END AS problem,
    line AS raw_line
FROM records
WHERE problem IS NOT NULL
