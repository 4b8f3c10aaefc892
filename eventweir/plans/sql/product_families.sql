WITH RECURSIVE steps AS (
    SELECT lag(product_id) OVER browsing AS a, product_id AS b,
        epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER browsing AS pause
    FROM stored_events
    WINDOW browsing AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)),
moves AS (SELECT a, b FROM steps WHERE a <> b AND pause <= 1800000000),
pairs AS (
    SELECT a, b, count(*) AS n
    FROM (SELECT a, b FROM moves UNION ALL SELECT b, a FROM moves) GROUP BY a, b),
links AS (
    SELECT a, b FROM pairs
    QUALIFY n >= 2 AND 20 * n >= sum(n) OVER (PARTITION BY a)
        AND 20 * n >= sum(n) OVER (PARTITION BY b)),
reach AS (
    SELECT DISTINCT product_id, product_id AS reached FROM stored_events
    UNION
    SELECT product_id, b FROM reach JOIN links ON a = reached)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY product_id
