WITH {{csv_records}},
{{record_survivors}}
SELECT {{fields}}, file_id, rejected_by FROM survivors WHERE rejected_by IS NOT NULL
