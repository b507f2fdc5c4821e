-- Validation and test cloze samples: last item masked, one mask slot, padded to 200.
WITH interactions AS (
    SELECT user_id, item_id, ts FROM ratings
    WHERE item_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL AND user_id IS NOT NULL
), histories AS (
    SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n
    FROM interactions GROUP BY user_id HAVING count(*) >= 5
), ends AS (
    SELECT user_id, items, 2 AS sample_type, n AS e FROM histories
    UNION ALL SELECT user_id, items, 1, n - 1 FROM histories
), w AS (
    SELECT user_id, sample_type, e, items[greatest(e - 200, 0) + 1 : e] AS win FROM ends
)
SELECT user_id, CAST(sample_type AS INTEGER) AS sample_type,
       list_concat(win, list_resize([]::BIGINT[], 200 - len(win), 0)) AS input_ids,
       list_concat(list_resize([]::BIGINT[], len(win), 1), list_resize([]::BIGINT[], 200 - len(win), 0)) AS input_mask,
       [CAST(len(win) - 1 AS BIGINT)] AS masked_lm_positions,
       [win[len(win)]] AS masked_lm_ids,
       [CAST(1.0 AS FLOAT)] AS masked_lm_weights
FROM w
