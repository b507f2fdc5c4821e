-- Well-formed next-item records with the label as a scalar.
SELECT sample_id, split, input_ids, input_mask, label[1] AS label
FROM next_item_records
WHERE len(input_ids) = 200 AND len(input_mask) = 200 AND len(label) = 1
