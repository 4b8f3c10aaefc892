WITH {{stored}},
{{csv_records}},
{{record_survivors}},
accepted AS (SELECT {{fields}} FROM survivors WHERE rejected_by IS NULL)
SELECT *, if(event_id IN (SELECT event_id FROM stored), 'updated', 'inserted') AS outcome
FROM accepted
UNION ALL
SELECT {{fields}}, 'kept' FROM stored ANTI JOIN accepted USING (event_id)
