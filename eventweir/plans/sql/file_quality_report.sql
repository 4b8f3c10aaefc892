WITH {{csv_records}}
SELECT file_id, count(*) AS n_records,
    count(*) FILTER (n_cells <> 6 OR bad_cell IS NOT NULL) AS n_malformed,
    count(*) FILTER (rejected_by = 'validation') AS n_invalid,
    count(*) FILTER (rejected_by = 'constraint') AS n_refused,
    100 * count(*) FILTER (rejected_by IS NULL) / count(*) AS accepted_pct
FROM (SELECT {{judged}} FROM records)
GROUP BY file_id
