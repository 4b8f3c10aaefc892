WITH {{feed_survivors}}
SELECT batch_id, count(*) - count(rejected_by) AS n_stored, count(rejected_by) AS n_quarantined,
    {{revenue}} AS revenue
FROM (SELECT * REPLACE (if(rejected_by IS NULL, price, NULL) AS price) FROM survivors)
GROUP BY batch_id
