staged AS (
    SELECT * REPLACE (
        timezone('UTC', event_timestamp) AS event_timestamp,
        timezone('UTC', ingestion_timestamp) AS ingestion_timestamp)
    FROM staged_events)
