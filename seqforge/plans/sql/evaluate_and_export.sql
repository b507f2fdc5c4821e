-- Test loss (per slot), weighted Recall@10 and MAP@10 of scored slots.
WITH r AS (
    SELECT coalesce(CAST(weight AS DOUBLE), 1.0) AS w,
           coalesce(list_position(list_transform(list_sort(list_transform(logits, lambda x, i: {'s': -CAST(x AS DOUBLE), 'i': CAST(i - 1 AS BIGINT)}))[1:10], lambda t: t.i), label), 0) AS rank,
           coalesce(CAST(weight AS DOUBLE), 1.0) * ((list_max(CAST(logits AS DOUBLE[])) + ln(list_sum(list_transform(CAST(logits AS DOUBLE[]), lambda x: exp(x - list_max(CAST(logits AS DOUBLE[]))))))) - CAST(logits[label + 1] AS DOUBLE)) AS term
    FROM slot_logits
)
SELECT sum(term) / count(*) AS loss,
       coalesce(sum(CASE WHEN rank > 0 THEN w ELSE 0 END) / nullif(sum(w), 0), 0) AS recall_at_10,
       coalesce(sum(CASE WHEN rank > 0 THEN w / rank ELSE 0 END) / nullif(sum(w), 0), 0) AS masked_map_at_10
FROM r
