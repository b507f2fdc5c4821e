-- The last-item-masked copy (dup_idx 10) of every sliding train window, padded to 200 / 40.
WITH interactions AS (
    SELECT user_id, item_id, ts FROM ratings
    WHERE item_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL AND user_id IS NOT NULL
), histories AS (
    SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n
    FROM interactions GROUP BY user_id HAVING count(*) >= 5
), ends AS (
    SELECT user_id, items, unnest(range(n - 2, 0, -100)) AS e FROM histories
), w AS (
    SELECT user_id, e, items[greatest(e - 200, 0) + 1 : e] AS win FROM ends
)
SELECT user_id, CAST(e AS INTEGER) AS end_idx, 10 AS dup_idx,
       list_concat(win, list_resize([]::BIGINT[], 200 - len(win), 0)) AS input_ids,
       list_concat(list_resize([]::BIGINT[], len(win), 1), list_resize([]::BIGINT[], 200 - len(win), 0)) AS input_mask,
       list_concat([CAST(len(win) - 1 AS BIGINT)], list_resize([]::BIGINT[], 39, 0)) AS masked_lm_positions,
       list_concat([win[len(win)]], list_resize([]::BIGINT[], 39, 0)) AS masked_lm_ids,
       list_concat([CAST(1.0 AS FLOAT)], list_resize([]::FLOAT[], 39, 0.0)) AS masked_lm_weights
FROM w
