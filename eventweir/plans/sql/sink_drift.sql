WITH {{attempts}}
SELECT run_id, batch_id,
    min(end_ts) FILTER (status = 'ok' AND sink = 'table') AS table_done,
    min(end_ts) FILTER (status = 'ok' AND sink = 'quarantine') AS quarantine_done,
    (epoch_us(quarantine_done) - epoch_us(table_done)) / 1e6 AS drift_seconds,
    if(table_done IS NULL, if(quarantine_done IS NULL, 'neither', 'quarantine'),
       if(quarantine_done IS NULL, 'table', 'both')) AS written_to
FROM attempts
GROUP BY run_id, batch_id
