WITH {{json_members}}
SELECT name AS member_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_kind,
    count(*) AS n_lines, min(file_id) AS first_file_id, max(file_id) AS last_file_id,
    name IN ('event_id', 'user_id', 'product_id', 'event_type', 'price', 'event_timestamp')
        AS declared
FROM members
GROUP BY ALL
