feed AS (
    SELECT * REPLACE (
        {{money}} AS price,
        timezone('UTC', arrived_at) AS arrived_at,
        timezone('UTC', event_timestamp) AS event_timestamp)
    FROM event_feed)
