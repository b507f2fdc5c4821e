-- Every-prefix windows (at most 200 items) of customers' purchases in time order.
WITH bought AS (
    SELECT o_custkey AS user_id, l_partkey + 1 AS item_id, o_orderdate AS ts
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE l_partkey >= 0 AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), histories AS (
    SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n
    FROM bought GROUP BY user_id HAVING count(*) >= 5
), ends AS (
    SELECT user_id, items, 2 AS sample_type, n AS e FROM histories
    UNION ALL SELECT user_id, items, 1, n - 1 FROM histories
    UNION ALL SELECT user_id, items, 0, unnest(range(n - 2, 0, -1)) FROM histories
)
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(sample_type AS INTEGER) AS sample_type,
       CAST(e AS INTEGER) AS end_idx, items[greatest(e - 200, 0) + 1 : e] AS input_ids
FROM ends
