WITH {{stored}}
SELECT * FROM stored
WHERE user_id = (
    SELECT min(user_id) FROM stored
        WHERE event_timestamp = (SELECT max(event_timestamp) FROM stored))
