-- Next-item vocabulary: [UNK]=0, items by context count desc then id.
WITH interactions AS (
    SELECT user_id, item_id, ts FROM ratings
    WHERE item_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL AND user_id IS NOT NULL
), histories AS (
    SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n
    FROM interactions GROUP BY user_id HAVING count(*) >= 5
), ends AS (
    SELECT user_id, items, unnest(range(n - 2, 0, -1)) AS e FROM histories
), elems AS (
    SELECT unnest(items[greatest(e - 200, 0) + 1 : e - 1]) AS item_id FROM ends
),
counts AS (SELECT item_id, count(*) AS cnt FROM elems GROUP BY item_id), ranked AS (
    SELECT CAST(item_id AS VARCHAR) AS token, row_number() OVER (ORDER BY cnt DESC, item_id) AS idx FROM counts
)
SELECT '[UNK]' AS token, CAST(0 AS BIGINT) AS idx
UNION ALL SELECT token, CAST(idx AS BIGINT) FROM ranked
