WITH {{csv_records}},
{{record_survivors}},
runs AS (
    SELECT file_id, ntile(2) OVER (ORDER BY file_id)::INT AS run_no
    FROM (SELECT DISTINCT file_id FROM csv_lines))
SELECT event_id, file_id, if(rejected_by IS NULL, 'table', 'quarantine') AS sink, run_no
FROM survivors JOIN runs USING (file_id)
