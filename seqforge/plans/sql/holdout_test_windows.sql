-- Test window per kept user: the last up to 200 items.
WITH interactions AS (
    SELECT user_id, item_id, ts FROM ratings
    WHERE item_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL AND user_id IS NOT NULL
), histories AS (
    SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n
    FROM interactions GROUP BY user_id HAVING count(*) >= 5
)
SELECT user_id, 2 AS sample_type, CAST(n AS INTEGER) AS end_idx,
       items[greatest(n - 200, 0) + 1 : n] AS input_ids
FROM histories
