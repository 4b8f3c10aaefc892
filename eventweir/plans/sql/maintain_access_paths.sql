WITH {{merged}}
SELECT 'user' AS access_path, {{fields}} FROM merged
WHERE user_id = (SELECT arg_max(user_id, stage_id) FROM staged)
UNION ALL
SELECT 'type', {{fields}} FROM merged WHERE event_type = 'purchase'
UNION ALL
SELECT 'time', {{fields}} FROM merged
WHERE event_timestamp >= TIMESTAMP '2025-03-02' AND event_timestamp < TIMESTAMP '2025-03-04'
