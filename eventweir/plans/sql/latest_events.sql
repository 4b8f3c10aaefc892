WITH {{stored}}
SELECT row_number() OVER (ORDER BY ingestion_timestamp DESC NULLS LAST, event_id)::INT AS place, *
FROM stored
QUALIFY place <= 10
