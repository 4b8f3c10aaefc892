WITH {{stored}},
{{feed}},
aged AS (SELECT *, max(arrived_at) OVER (PARTITION BY batch_id) AS landed_at FROM feed),
survivors AS (
    SELECT * FROM (SELECT {{judged}} FROM aged)
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY landed_at, batch_id, delivery_id) = 1),
accepted AS (SELECT {{fields}} FROM survivors WHERE rejected_by IS NULL)
SELECT *, if(event_id IN (SELECT event_id FROM stored), 'updated', 'inserted') AS outcome
FROM accepted
UNION ALL
SELECT {{fields}}, 'kept' FROM stored ANTI JOIN accepted USING (event_id)
