-- Windows (step 1) that differ between the histories without and with the ratings at times divisible by
-- 100.
WITH interactions AS (
    SELECT user_id, item_id, ts FROM ratings
    WHERE item_id > 0 AND ts IS NOT NULL AND user_id IS NOT NULL
), histories AS (
    SELECT 'old' AS version, user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n
    FROM interactions WHERE ts % 100 <> 0 GROUP BY user_id HAVING count(*) >= 5
    UNION ALL
    SELECT 'new', user_id, list(item_id ORDER BY ts, item_id), count(*)
    FROM interactions GROUP BY user_id HAVING count(*) >= 5
), ends AS (
    SELECT version, user_id, items, 2 AS sample_type, n AS e FROM histories
    UNION ALL SELECT version, user_id, items, 1, n - 1 FROM histories
    UNION ALL SELECT version, user_id, items, 0, unnest(range(n - 2, 0, -1)) FROM histories
), w AS (
    SELECT version, user_id, CAST(sample_type AS INTEGER) AS sample_type, CAST(e AS INTEGER) AS end_idx,
           items[greatest(e - 200, 0) + 1 : e] AS input_ids
    FROM ends
)
SELECT user_id, sample_type, end_idx,
       CASE WHEN o.input_ids IS NULL THEN 'added' WHEN n.input_ids IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       coalesce(n.input_ids, o.input_ids) AS input_ids
FROM (SELECT * FROM w WHERE version = 'old') o
FULL JOIN (SELECT * FROM w WHERE version = 'new') n USING (user_id, sample_type, end_idx)
WHERE o.input_ids IS DISTINCT FROM n.input_ids
