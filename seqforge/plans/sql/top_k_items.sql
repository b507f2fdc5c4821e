-- Ten best vocabulary indices per slot, lower index first on ties.
SELECT slot_id, list_transform(list_sort(list_transform(logits, lambda x, i: {'s': -CAST(x AS DOUBLE), 'i': CAST(i - 1 AS BIGINT)}))[1:10], lambda t: t.i) AS top_k FROM slot_logits
