-- Weighted softmax cross-entropy per slot and per unit of weight.
WITH t AS (
    SELECT coalesce(CAST(weight AS DOUBLE), 1.0) AS w,
           coalesce(CAST(weight AS DOUBLE), 1.0) * ((list_max(CAST(logits AS DOUBLE[])) + ln(list_sum(list_transform(CAST(logits AS DOUBLE[]), lambda x: exp(x - list_max(CAST(logits AS DOUBLE[]))))))) - CAST(logits[label + 1] AS DOUBLE)) AS term
    FROM slot_logits
)
SELECT sum(term) / count(*) AS loss_per_slot, sum(term) / nullif(sum(w), 0) AS loss_per_weight FROM t
