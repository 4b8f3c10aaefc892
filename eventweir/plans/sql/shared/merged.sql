{{stored}},
{{staged}},
merged AS (
    (SELECT {{fields}}, coalesce(ingestion_timestamp, TIMESTAMP '2025-03-11') AS ingestion_timestamp
     FROM staged QUALIFY stage_id = max(stage_id) OVER (PARTITION BY event_id))
    UNION ALL
    SELECT * FROM stored ANTI JOIN staged USING (event_id))
