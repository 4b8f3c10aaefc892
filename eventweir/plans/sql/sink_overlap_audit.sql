WITH {{stored}},
{{quarantined_records}}
SELECT event_id, count(*) AS n_quarantined, min(written_at) AS first_quarantined,
    ingestion_timestamp, ingestion_timestamp > min(written_at) AS stored_later
FROM (SELECT {{judged}} FROM records) JOIN stored USING (event_id)
GROUP BY event_id, ingestion_timestamp
