SELECT event_type, count(*) AS n_events,
    floor(10000 * count(*) / sum(count(*)) OVER () + 0.5) / 100 AS percentage
FROM stored_events
GROUP BY event_type
