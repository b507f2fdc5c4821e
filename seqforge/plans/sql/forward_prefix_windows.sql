-- Start-anchored train windows ending at 1 .. n-2, at most 200 items each.
WITH interactions AS (
    SELECT user_id, item_id, ts FROM ratings
    WHERE item_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL AND user_id IS NOT NULL
), histories AS (
    SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n
    FROM interactions GROUP BY user_id HAVING count(*) >= 5
), ends AS (
    SELECT user_id, items, unnest(range(1, n - 1, 1)) AS e FROM histories
)
SELECT user_id, CAST(e AS INTEGER) AS end_idx, items[greatest(e - 200, 0) + 1 : e] AS input_ids
FROM ends
