WITH {{stored}},
{{feed_survivors}},
lake AS (SELECT {{fields}} FROM survivors WHERE rejected_by IS NULL)
SELECT unnest(['table', 'lake']) AS sink, * FROM lake
UNION ALL
SELECT 'table', {{fields}} FROM stored ANTI JOIN lake USING (event_id)
UNION ALL
SELECT 'quarantine', {{fields}} FROM survivors WHERE rejected_by IS NOT NULL
