-- Item occurrences over cloze train windows (step 100), times the 11 samples per window.
WITH interactions AS (
    SELECT user_id, item_id, ts FROM ratings
    WHERE item_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL AND user_id IS NOT NULL
), histories AS (
    SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n
    FROM interactions GROUP BY user_id HAVING count(*) >= 5
), ends AS (
    SELECT user_id, items, unnest(range(n - 2, 0, -100)) AS e FROM histories
), elems AS (
    SELECT unnest(items[greatest(e - 200, 0) + 1 : e]) AS item_id FROM ends
)
SELECT item_id, 11 * count(*) AS cnt FROM elems GROUP BY item_id
