{{json_members}},
by_kind AS (
    SELECT file_id, line_no, name,
        if(kind = 'VARCHAR', value ->> '$', NULL) AS text,
        if(kind IN ('BIGINT', 'UBIGINT'), value::VARCHAR, NULL) AS whole,
        if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), value::VARCHAR, NULL) AS number,
        if(json_type(value, '$.channel') = 'VARCHAR', value ->> '$.channel', NULL) AS channel
    FROM members),
texts AS (
    SELECT file_id, line_no,
        max(text) FILTER (name = 'event_id') AS event_id,
        max(whole) FILTER (name = 'user_id') AS user_text,
        max(whole) FILTER (name = 'product_id') AS product_text,
        max(text) FILTER (name = 'event_type') AS event_type,
        max(number) FILTER (name = 'price') AS price_text,
        max(text) FILTER (name = 'event_timestamp') AS time_text,
        max(text) FILTER (name = 'currency') AS currency,
        max(TRY_CAST(whole AS INT)) FILTER (name = 'quantity') AS quantity,
        max(channel) FILTER (name = 'context') AS channel
    FROM objects LEFT JOIN by_kind USING (file_id, line_no)
    GROUP BY file_id, line_no),
{{typed_records}}
