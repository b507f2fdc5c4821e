-- Weighted MAP@20 (mean reciprocal rank within the top 20) over scored slots.
WITH r AS (
    SELECT coalesce(CAST(weight AS DOUBLE), 1.0) AS w,
           coalesce(list_position(list_transform(list_sort(list_transform(logits, lambda x, i: {'s': -CAST(x AS DOUBLE), 'i': CAST(i - 1 AS BIGINT)}))[1:20], lambda t: t.i), label), 0) AS rank
    FROM slot_logits
)
SELECT coalesce(sum(CASE WHEN rank > 0 THEN w / rank ELSE 0 END) / nullif(sum(w), 0), 0) AS masked_map_at_20 FROM r
