WITH {{feed}},
texts AS (
    SELECT arrived_at::DATE AS arrival_date,
        COLUMNS(* EXCLUDE (delivery_id, batch_id, arrived_at))::VARCHAR
    FROM feed)
SELECT arrival_date, field_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    count(*) FILTER (trim(cell, ' ') = '') AS n_blank, count(DISTINCT cell) AS n_distinct
FROM texts UNPIVOT INCLUDE NULLS (cell FOR field_name IN ({{fields}}))
GROUP BY ALL
