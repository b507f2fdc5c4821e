-- The ten other items with the highest cosine similarity to each catalog item.
WITH items AS (
    SELECT item_id, CAST(embedding AS DOUBLE[]) AS v FROM item_vectors
), sized AS (
    SELECT item_id, v, sqrt(list_inner_product(v, v)) AS length FROM items
), pairs AS (
    SELECT a.item_id, b.item_id AS other,
           CASE WHEN a.length * b.length > 0 THEN list_inner_product(a.v, b.v) / (a.length * b.length)
                ELSE 0 END AS similarity
    FROM sized a JOIN sized b ON a.item_id <> b.item_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other) AS r FROM pairs
)
SELECT item_id, list(other ORDER BY r) AS similar_items, list(similarity ORDER BY r) AS similarities
FROM ranked WHERE r <= 10 GROUP BY item_id
