WITH {{stored}}
SELECT ingestion_timestamp, count(*) AS n_rows,
    sum(count(*)) OVER (ORDER BY ingestion_timestamp NULLS FIRST)::BIGINT AS n_total
FROM stored
GROUP BY ingestion_timestamp
QUALIFY ingestion_timestamp IS NOT NULL
