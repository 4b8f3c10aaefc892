WITH {{csv_records}},
judged AS (SELECT {{judged}} FROM records)
SELECT file_id, line_no, event_id,
    CASE WHEN rejected_by IS NOT NULL THEN 'rejected'
         WHEN row_number() OVER copies = 1 THEN 'stored'
         ELSE 'duplicate' END AS fate
FROM judged
WINDOW copies AS (PARTITION BY event_id, rejected_by ORDER BY file_id, line_no)
