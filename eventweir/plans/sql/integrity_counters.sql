WITH {{feed}},
judged AS (SELECT {{judged}} FROM feed),
fates AS (
    SELECT delivery_id,
        CASE WHEN delivery_id > min(delivery_id) OVER (PARTITION BY event_id)
                 THEN if(event_id IS NULL, 'null_id_dropped', 'duplicate')
             WHEN rejected_by = 'validation' THEN 'invalid'
             WHEN rejected_by = 'constraint' THEN 'refused'
             WHEN event_id IN (SELECT event_id FROM stored_events) THEN 'updated'
             ELSE 'inserted' END AS fate
    FROM judged),
all_fates AS (
    SELECT unnest(['null_id_dropped', 'duplicate', 'invalid', 'refused', 'updated', 'inserted'])
        AS fate)
SELECT fate, count(delivery_id) AS n_rows FROM all_fates LEFT JOIN fates USING (fate) GROUP BY fate
