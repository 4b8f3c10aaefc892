WITH {{csv_records}}
SELECT file_id, line_no, {{fields}}, n_cells <> 6 OR bad_cell IS NOT NULL AS malformed FROM records
