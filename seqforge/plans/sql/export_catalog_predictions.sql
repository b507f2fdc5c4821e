-- Predictions CSV rows: true next item and the ten best catalog items per context.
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
SELECT CAST(s.item_id AS VARCHAR) AS label,
       CAST(t.top_items[1] AS VARCHAR) AS output_0,
       CAST(t.top_items[2] AS VARCHAR) AS output_1,
       CAST(t.top_items[3] AS VARCHAR) AS output_2,
       CAST(t.top_items[4] AS VARCHAR) AS output_3,
       CAST(t.top_items[5] AS VARCHAR) AS output_4,
       CAST(t.top_items[6] AS VARCHAR) AS output_5,
       CAST(t.top_items[7] AS VARCHAR) AS output_6,
       CAST(t.top_items[8] AS VARCHAR) AS output_7,
       CAST(t.top_items[9] AS VARCHAR) AS output_8,
       CAST(t.top_items[10] AS VARCHAR) AS output_9
FROM slot_states s JOIN top t USING (state_id)
