WITH {{quarantined_records}},
reasons AS (
    SELECT file_id, written_at::DATE AS written_date, unnest([
        if(user_id IS NULL, 'missing_user_id', NULL),
        if(event_type IS NULL, 'missing_event_type', NULL),
        if(event_timestamp IS NULL, 'missing_event_timestamp', NULL),
        if(event_type = 'purchase' AND price IS NULL, 'missing_price', NULL),
        if({{is_valid}}, 'now_valid', NULL)]) AS reason
    FROM records)
SELECT written_date, reason, count(*) AS n_records, count(DISTINCT file_id) AS n_files
FROM reasons
WHERE reason IS NOT NULL
GROUP BY ALL
