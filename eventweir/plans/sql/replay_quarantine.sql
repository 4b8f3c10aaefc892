WITH {{quarantined_records}},
judged AS (SELECT {{judged}} FROM records)
SELECT file_id, line_no, {{fields}},
    CASE WHEN rejected_by IS NOT NULL THEN 'rejected'
         WHEN row_number() OVER last_first > 1 THEN 'superseded'
         WHEN event_id IN (SELECT event_id FROM stored_events) THEN 'updated'
         ELSE 'inserted' END AS outcome
FROM judged
WINDOW last_first AS (PARTITION BY event_id, rejected_by ORDER BY file_id DESC, line_no DESC)
