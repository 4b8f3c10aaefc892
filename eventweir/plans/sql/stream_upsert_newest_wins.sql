WITH {{stored}},
{{staged}}
SELECT {{fields}}, ingestion_timestamp, stage_id
FROM (FROM stored UNION ALL BY NAME FROM staged)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY event_timestamp DESC, stage_id DESC NULLS LAST) = 1
