-- Histories of implicit positives (rating > 2.0) of users keeping at least five of them.
WITH interactions AS (
    SELECT user_id, item_id, ts FROM ratings
    WHERE rating IS NOT NULL AND rating > 2.0
      AND item_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL
)
SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, CAST(count(*) AS INTEGER) AS n
FROM interactions GROUP BY user_id HAVING count(*) >= 5
