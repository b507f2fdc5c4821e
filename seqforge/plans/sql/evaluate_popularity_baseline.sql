-- Recall@10 and MAP@10 of recommending the ten most popular train items to every user.
WITH placed AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id DESC) AS back,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM ratings WHERE user_id IS NOT NULL AND item_id > 0 AND ts IS NOT NULL
), kept AS (
    SELECT * FROM placed WHERE n >= 5
), popular AS (
    SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank
    FROM kept WHERE back > 2 GROUP BY item_id QUALIFY rank <= 10
), targets AS (
    SELECT CASE back WHEN 1 THEN 'test' ELSE 'val' END AS split, rank
    FROM kept LEFT JOIN popular USING (item_id) WHERE back <= 2
)
SELECT s.split, count(t.split) AS users,
       coalesce(count(t.rank) / nullif(count(t.split), 0), 0) AS recall_at_10,
       coalesce(sum(1 / t.rank) / nullif(count(t.split), 0), 0) AS masked_map_at_10
FROM (VALUES ('val'), ('test')) s(split) LEFT JOIN targets t ON t.split = s.split
GROUP BY s.split
