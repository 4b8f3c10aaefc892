survivors AS (
    SELECT * FROM (SELECT {{judged}} FROM records)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_id, line_no) = 1)
