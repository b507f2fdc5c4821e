-- Length, last 199 items and latest time of every user's history.
SELECT user_id, count(*) AS n, (list(item_id ORDER BY ts, item_id))[-199:] AS items, max(ts) AS last_ts
FROM ratings
WHERE item_id > 0 AND ts IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id
