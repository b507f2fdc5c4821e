-- Ten best catalog items of every context vector.
WITH scores AS (
    SELECT s.state_id, v.item_id,
           list_inner_product(CAST(s.state AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) + coalesce(v.bias, 0) AS score
    FROM slot_states s, item_vectors v
), ranked AS (
    SELECT state_id, item_id, row_number() OVER (PARTITION BY state_id ORDER BY score DESC, item_id) AS r
    FROM scores
), top AS (
    SELECT state_id, list(item_id ORDER BY r) AS top_items FROM ranked WHERE r <= 10 GROUP BY state_id
)
SELECT state_id, top_items FROM top
