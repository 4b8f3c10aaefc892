WITH {{stored}}
SELECT * FROM stored
WHERE event_timestamp >= TIMESTAMP '2025-02-10 18:00:00'
  AND event_timestamp < TIMESTAMP '2025-02-12 06:00:00'
