-- From "lines", the CSV lines that hold a record.
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
        lambda cell: nullif(regexp_replace(cell, '^"([^"]*)"$', '\1'), '')) AS cells
    FROM lines),
texts AS (
    SELECT *, len(cells)::INT AS n_cells, cells[1] AS event_id, cells[2] AS user_text,
        cells[3] AS product_text, cells[4] AS event_type, cells[5] AS price_text,
            cells[6] AS time_text
    FROM split),
{{typed_records}}
