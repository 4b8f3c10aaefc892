lines AS (
    SELECT * REPLACE (timezone('UTC', written_at) AS written_at)
    FROM bad_records WHERE trim(line, ' ') <> ''),
{{split_records}}
