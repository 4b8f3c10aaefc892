WITH {{json_records}},
{{record_survivors}}
SELECT {{fields}} FROM survivors WHERE rejected_by IS NULL
