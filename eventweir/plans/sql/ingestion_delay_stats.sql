WITH {{stored}},
delays AS (
    SELECT ingestion_timestamp::DATE AS ingestion_date,
        (epoch_us(ingestion_timestamp) - epoch_us(event_timestamp)) / 1e6 AS delay
    FROM stored WHERE ingestion_timestamp IS NOT NULL)
SELECT ingestion_date, count(*) AS n_events, count(*) FILTER (delay < 0) AS n_negative,
    min(delay) AS min_seconds, avg(delay) AS avg_seconds, max(delay) AS max_seconds,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds
FROM delays
GROUP BY ingestion_date
