-- Weighted Recall@10 and MAP@10 of the true next item over the full catalog.
WITH scores AS (
    SELECT s.state_id, v.item_id,
           list_inner_product(CAST(s.state AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) + coalesce(v.bias, 0) AS score
    FROM slot_states s, item_vectors v
), ranked AS (
    SELECT state_id, item_id, row_number() OVER (PARTITION BY state_id ORDER BY score DESC, item_id) AS r
    FROM scores
), top AS (
    SELECT state_id, list(item_id ORDER BY r) AS top_items FROM ranked WHERE r <= 10 GROUP BY state_id
), r AS (
    SELECT CAST(s.weight AS DOUBLE) AS w, coalesce(list_position(t.top_items, s.item_id), 0) AS rank
    FROM slot_states s JOIN top t USING (state_id)
)
SELECT coalesce(sum(CASE WHEN rank > 0 THEN w ELSE 0 END) / nullif(sum(w), 0), 0) AS recall_at_10,
       coalesce(sum(CASE WHEN rank > 0 THEN w / rank ELSE 0 END) / nullif(sum(w), 0), 0) AS masked_map_at_10
FROM r
