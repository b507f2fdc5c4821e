-- Log-probabilities of every slot over the whole vocabulary.
SELECT slot_id, list_transform(CAST(logits AS DOUBLE[]), lambda x: x - lse) AS log_probs
FROM (SELECT slot_id, logits, (list_max(CAST(logits AS DOUBLE[])) + ln(list_sum(list_transform(CAST(logits AS DOUBLE[]), lambda x: exp(x - list_max(CAST(logits AS DOUBLE[]))))))) AS lse FROM slot_logits)
