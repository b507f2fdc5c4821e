-- Test, validation and sliding train windows (step 100) tagged by sample type.
WITH interactions AS (
    SELECT user_id, item_id, ts FROM ratings
    WHERE item_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL AND user_id IS NOT NULL
), histories AS (
    SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n
    FROM interactions GROUP BY user_id HAVING count(*) >= 5
), ends AS (
    SELECT user_id, items, 2 AS sample_type, n AS e FROM histories
    UNION ALL SELECT user_id, items, 1, n - 1 FROM histories
    UNION ALL SELECT user_id, items, 0, unnest(range(n - 2, 0, -100)) FROM histories
)
SELECT user_id, CAST(sample_type AS INTEGER) AS sample_type, CAST(e AS INTEGER) AS end_idx,
       items[greatest(e - 200, 0) + 1 : e] AS input_ids
FROM ends
