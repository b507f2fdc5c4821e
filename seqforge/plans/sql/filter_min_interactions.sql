-- Interactions of users with at least five interactions.
WITH interactions AS (
    SELECT user_id, item_id, rating, ts FROM ratings
    WHERE item_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL
)
SELECT user_id, item_id, rating, ts FROM interactions
WHERE user_id IN (SELECT user_id FROM interactions GROUP BY user_id HAVING count(*) >= 5)
